-- uses: hourly_cell_track
WITH flows AS (
    SELECT a.grid_id AS from_grid_id, b.grid_id AS to_grid_id, b.hour_class,
           count(*) AS n_moves, count(DISTINCT a.imsi) AS n_subscribers
    FROM hourly_cell_track a
    JOIN hourly_cell_track b ON b.imsi = a.imsi AND b.hour_ts = a.hour_ts + INTERVAL 1 HOUR
    WHERE a.grid_id <> b.grid_id
    GROUP BY ALL
)
SELECT f.*, f.n_moves - coalesce(back.n_moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back ON back.from_grid_id = f.to_grid_id AND back.to_grid_id = f.from_grid_id
                    AND back.hour_class = f.hour_class
