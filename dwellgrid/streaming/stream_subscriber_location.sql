-- uses: valid_pings
WITH weighted AS (
    SELECT *, coalesce(date_diff('second', ping_time, lead(ping_time) OVER in_hour), 0) AS w
    FROM valid_pings
    WHERE received_at <= hour_ts + INTERVAL 7 HOURS
    WINDOW in_hour AS (PARTITION BY imsi, hour_ts ORDER BY ping_time, x, y)
)
SELECT imsi, hour_ts, imsi_date, sum(x * w) / sum(w) AS cx, sum(y * w) / sum(w) AS cy,
       sum(w)::BIGINT AS sum_weight, count(*) AS n_pings
FROM weighted
GROUP BY ALL
HAVING sum(w) > 0
