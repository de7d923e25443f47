-- uses: all_polygons
SELECT grid_id, objectid, wadmpr, wadmkk, wadmkc, wadmkd, min_x, min_y, max_x, max_y,
       (min_x + max_x) / 2 AS mid_x, (min_y + max_y) / 2 AS mid_y
FROM demand_grid JOIN all_polygons ON id = objectid
WHERE layer = 'demand_grid' AND usable AND grid_id IS NOT NULL
QUALIFY objectid = max(objectid) OVER (PARTITION BY grid_id)
