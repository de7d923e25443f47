-- uses: ping_dwell, ping_cells
WITH cells AS (
    SELECT grid_id, count(*) AS n_pings, list(duration ORDER BY duration) AS durations
    FROM ping_dwell JOIN ping_cells USING (x, y)
    WHERE duration > 0
    GROUP BY grid_id
)
SELECT grid_id, n_pings,
       durations[(50 * n_pings + 99) // 100] AS p50,
       durations[(90 * n_pings + 99) // 100] AS p90,
       durations[(99 * n_pings + 99) // 100] AS p99
FROM cells
