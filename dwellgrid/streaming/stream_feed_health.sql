-- uses: checked_pings
WITH delayed AS (
    SELECT *, CASE WHEN reason IS NULL THEN date_diff('second', ping_time, received_at) END AS delay
    FROM checked_pings
)
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS n_rows,
       count(*) FILTER (reason = 'no_imsi') AS n_no_imsi,
       count(*) FILTER (reason = 'bad_time') AS n_bad_time,
       count(*) FILTER (reason = 'bad_position') AS n_bad_position,
       count(delay) AS n_valid, count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay
FROM delayed
GROUP BY ALL
