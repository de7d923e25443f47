-- uses: hourly_cell_track, home_work_cells
WITH visitors AS (
    SELECT grid_id, date,
           CASE WHEN grid_id = home_grid_id THEN 'resident'
                WHEN row_number() OVER (PARTITION BY imsi, grid_id ORDER BY date) = 1 THEN 'first'
                ELSE 'returning' END AS kind
    FROM (SELECT DISTINCT imsi, grid_id, hour_ts::DATE AS date FROM hourly_cell_track)
    JOIN home_work_cells USING (imsi)
)
SELECT grid_id, date, count(*) AS n_subscribers,
       count(*) FILTER (kind = 'resident') AS n_residents,
       count(*) FILTER (kind = 'first') AS n_first_time,
       count(*) FILTER (kind = 'returning') AS n_returning
FROM visitors
GROUP BY ALL
