-- uses: hourly_cell_track
WITH days AS (
    SELECT imsi, hour_ts::DATE AS date, list(grid_id ORDER BY hour_ts) AS cells
    FROM hourly_cell_track GROUP BY ALL
), collapsed AS (
    SELECT imsi, date, list_filter(cells, lambda cell, i: i = 1 OR cell <> cells[i - 1]) AS stops
    FROM days
), routes AS (
    SELECT DISTINCT imsi, date, unnest([stops[i:i + 2] FOR i IN range(1, len(stops) - 1)]) AS route
    FROM collapsed
)
SELECT route[1] AS first_grid_id, route[2] AS second_grid_id, route[3] AS third_grid_id,
       count(*) AS n_days, count(DISTINCT imsi) AS n_subscribers
FROM routes
GROUP BY ALL
HAVING count(*) >= 3
