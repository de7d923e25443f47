-- uses: subscriber_location, covered_points
SELECT imsi_date, imsi, hour_ts, cx, cy, objectid, grid_id
FROM subscriber_location
JOIN covered_points ON x = cx AND y = cy
JOIN aoi_cells ON objectid = id
WHERE kind = 'centre' AND layer = 'aoi_cells'
