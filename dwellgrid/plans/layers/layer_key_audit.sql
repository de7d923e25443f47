WITH counts AS (
    SELECT grid_id,
           count(*) FILTER (layer = 'aoi') AS n_aoi, count(*) FILTER (layer = 'demand') AS n_demand,
           count(*) FILTER (layer = 'own') AS n_own, count(*) FILTER (layer = 'crowd') AS n_crowd
    FROM (SELECT grid_id, 'aoi' AS layer FROM aoi_cells
          UNION ALL SELECT grid_id, 'demand' FROM demand_grid
          UNION ALL SELECT grid_id, 'own' FROM signal_own
          UNION ALL SELECT grid_id, 'crowd' FROM signal_crowd)
    GROUP BY grid_id
), spelt AS (
    SELECT *, translate(trim(grid_id, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM counts
)
SELECT * EXCLUDE (plain),
       CASE WHEN grid_id IS NULL THEN 'null_key'
            WHEN n_demand > 1 THEN 'multiplied'
            WHEN n_demand = 1 THEN 'ok'
            WHEN plain IN (SELECT plain FROM spelt WHERE n_demand > 0) THEN 'misspelt'
            ELSE 'no_demand' END AS verdict
FROM spelt
