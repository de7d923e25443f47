-- uses: subscriber_location, location_cell_matches, all_polygons, polygon_edges
WITH lost AS (
    SELECT * FROM subscriber_location ANTI JOIN location_cell_matches USING (imsi, hour_ts)
), offsets AS (
    SELECT imsi, hour_ts, p.id, cx - x1 AS px, cy - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS along
    FROM lost
    JOIN all_polygons p
      ON cx BETWEEN min_x - 2001 AND max_x + 2001 AND cy BETWEEN min_y - 2001 AND max_y + 2001
    JOIN polygon_edges e ON e.layer = p.layer AND e.id = p.id
    WHERE p.layer = 'aoi_cells'
), distances AS (
    SELECT imsi, hour_ts, id AS objectid,
           min(sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)) AS distance_m
    FROM offsets
    GROUP BY imsi, hour_ts, id
    HAVING distance_m <= 2000
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY imsi, hour_ts) + 0.000001
), nearest_cells AS (
    SELECT * FROM distances QUALIFY objectid = min(objectid) OVER (PARTITION BY imsi, hour_ts)
)
SELECT imsi, hour_ts, objectid, grid_id, distance_m
FROM lost LEFT JOIN nearest_cells USING (imsi, hour_ts) LEFT JOIN aoi_cells USING (objectid)
