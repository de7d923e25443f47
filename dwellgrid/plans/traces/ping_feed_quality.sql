-- uses: checked_pings
WITH graded AS (
    SELECT *,
           row_number() OVER (PARTITION BY imsi, ping_time, x, y ORDER BY received_at) AS copy_no,
           date_diff('second', ping_time, date_trunc('second', received_at)) AS delay
    FROM checked_pings
)
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) FILTER (reason = 'no_imsi') AS n_no_imsi,
       count(*) FILTER (reason = 'bad_time') AS n_bad_time,
       count(*) FILTER (reason = 'bad_position') AS n_bad_position,
       count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason IS NULL AND copy_no > 1) AS n_repeats,
       count(*) FILTER (reason IS NULL AND delay > 3600) AS n_late,
       max(delay) FILTER (reason IS NULL) AS max_delay
FROM graded
GROUP BY ALL
