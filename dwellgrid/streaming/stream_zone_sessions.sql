-- uses: valid_pings, ping_zones
WITH marked AS (
    SELECT *, ping_time - lag(ping_time) OVER (PARTITION BY zone_id, imsi ORDER BY ping_time)
              > INTERVAL 1800 SECONDS AS after_gap
    FROM valid_pings JOIN ping_zones USING (x, y)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY zone_id, imsi ORDER BY ping_time) AS n
    FROM marked
)
SELECT zone_id, imsi, min(ping_time) AS first_time, max(ping_time) AS last_time, count(*) AS n_pings
FROM numbered
GROUP BY zone_id, imsi, n
