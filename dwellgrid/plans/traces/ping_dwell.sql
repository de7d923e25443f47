-- uses: valid_pings
SELECT imsi, row_number() OVER trace AS seq, ping_time, x, y,
       CASE WHEN lead(hour_ts) OVER trace = hour_ts
            THEN date_diff('second', ping_time, lead(ping_time) OVER trace) ELSE 0 END AS duration
FROM valid_pings
WINDOW trace AS (PARTITION BY imsi ORDER BY ping_time, x, y)
