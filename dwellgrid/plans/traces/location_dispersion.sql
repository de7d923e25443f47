-- uses: ping_dwell
WITH weighted AS (
    SELECT imsi, date_trunc('hour', ping_time) AS hour_ts, x, y,
           sum(duration) OVER (PARTITION BY imsi, hour_ts) > 0 AS dwell_weighted,
           if(dwell_weighted, duration, 1) AS w
    FROM ping_dwell
), centres AS (
    SELECT imsi, hour_ts, sum(w * x) / sum(w) AS cx, sum(w * y) / sum(w) AS cy
    FROM weighted GROUP BY ALL
), spreads AS (
    SELECT imsi, hour_ts, cx, cy,
           sqrt(sum(w * ((x - cx) ** 2 + (y - cy) ** 2)) / sum(w)) AS standard_distance,
           count(*) AS n_pings, dwell_weighted
    FROM weighted JOIN centres USING (imsi, hour_ts) GROUP BY ALL
)
SELECT * REPLACE (if(standard_distance < 0.001, 0, standard_distance) AS standard_distance)
FROM spreads
