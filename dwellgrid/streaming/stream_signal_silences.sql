-- uses: valid_pings
SELECT imsi, ping_time AS silent_from, x, y,
       lead(ping_time) OVER (PARTITION BY imsi ORDER BY ping_time, x, y) AS resumed_at
FROM valid_pings
QUALIFY date_diff('second', ping_time, coalesce(resumed_at, max(ping_time) OVER ())) > 21600
