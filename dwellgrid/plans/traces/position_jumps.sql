-- uses: valid_pings
SELECT *,
       sqrt((x - lag(x) OVER trace) ** 2 + (y - lag(y) OVER trace) ** 2) AS distance_m,
       date_diff('second', lag(ping_time) OVER trace, ping_time) AS gap_seconds
FROM (SELECT DISTINCT imsi, ping_time, x, y FROM valid_pings)
WINDOW trace AS (PARTITION BY imsi ORDER BY ping_time, x, y)
QUALIFY distance_m > 2000 AND distance_m > 70 * gap_seconds
