-- uses: hourly_cell_track
WITH homes AS (
    SELECT imsi, grid_id, count(*) AS n
    FROM hourly_cell_track WHERE hour_class IN ('Home_1', 'Home_2')
    GROUP BY imsi, grid_id
    QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY n DESC, grid_id) = 1
), workplaces AS (
    SELECT imsi, grid_id, count(*) AS n
    FROM hourly_cell_track WHERE hour_class = 'Working' AND isodow(hour_ts) <= 5
    GROUP BY imsi, grid_id
    QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY n DESC, grid_id) = 1
)
SELECT imsi, h.grid_id AS home_grid_id, coalesce(h.n, 0) AS home_hours,
       w.grid_id AS work_grid_id, coalesce(w.n, 0) AS work_hours, total_hours
FROM (SELECT imsi, count(*) AS total_hours FROM hourly_cell_track GROUP BY imsi)
LEFT JOIN homes h USING (imsi)
LEFT JOIN workplaces w USING (imsi)
