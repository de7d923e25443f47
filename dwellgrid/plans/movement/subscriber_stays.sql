-- uses: hourly_cell_track
WITH marked AS (
    SELECT *, (lag(hour_ts) OVER track = hour_ts - INTERVAL 1 HOUR
               AND lag(grid_id) OVER track = grid_id) IS NOT TRUE AS begins
    FROM hourly_cell_track
    WINDOW track AS (PARTITION BY imsi ORDER BY hour_ts)
), runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY imsi ORDER BY hour_ts) AS run FROM marked
)
SELECT imsi, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, grid_id,
       count(*)::INT AS n_hours, avg(cx) AS x, avg(cy) AS y
FROM runs
GROUP BY imsi, grid_id, run
HAVING count(*) >= 2
