-- uses: valid_pings, ping_cells
WITH latest AS (
    SELECT imsi, ping_time, x, y, count(*) OVER (PARTITION BY imsi) AS n_pings
    FROM valid_pings
    QUALIFY row_number() OVER (PARTITION BY imsi ORDER BY ping_time DESC, x DESC, y DESC) = 1
)
SELECT imsi, ping_time, x, y, min(grid_id) AS grid_id, n_pings
FROM latest LEFT JOIN ping_cells USING (x, y)
GROUP BY ALL
