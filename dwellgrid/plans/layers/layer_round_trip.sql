SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS format, * EXCLUDE (rings),
       len(rings)::INT AS n_rings, len(flatten(rings))::INT AS n_vertices
FROM demand_grid
