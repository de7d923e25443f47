-- uses: valid_pings, ping_cells
SELECT grid_id, time_bucket(INTERVAL 30 MINUTES, ping_time) - to_minutes(back) AS window_start,
       count(*) AS n_pings, count(DISTINCT imsi) AS n_subscribers
FROM (SELECT *, unnest([0, 30]) AS back FROM valid_pings JOIN ping_cells USING (x, y))
GROUP BY ALL
