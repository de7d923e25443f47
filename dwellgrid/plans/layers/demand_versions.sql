SELECT * FROM demand_grid UNION ALL BY NAME SELECT * FROM demand_edits
