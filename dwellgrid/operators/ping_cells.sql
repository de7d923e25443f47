-- uses: covered_points
SELECT DISTINCT x, y, grid_id
FROM covered_points JOIN aoi_cells ON objectid = id
WHERE kind = 'ping' AND layer = 'aoi_cells' AND grid_id IS NOT NULL
