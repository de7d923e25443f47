-- uses: location_cell_matches, day_parts
SELECT imsi, hour_ts, min(grid_id) AS grid_id, count(DISTINCT grid_id)::INT AS n_cells, cx, cy,
       hour_class
FROM location_cell_matches JOIN day_parts ON hour(hour_ts) BETWEEN from_hour AND to_hour
WHERE grid_id IS NOT NULL
GROUP BY ALL
