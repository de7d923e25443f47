-- uses: subscriber_location
WITH centres AS (
    SELECT imsi, hour_ts::DATE AS date, cx, cy,
           row_number() OVER (PARTITION BY imsi ORDER BY hour_ts) AS place
    FROM subscriber_location
), pairs AS (
    SELECT imsi, date, b.place - a.place AS apart,
           sqrt((a.cx - b.cx) ** 2 + (a.cy - b.cy) ** 2) AS length
    FROM centres a JOIN centres b USING (imsi, date)
), days AS (
    SELECT imsi, date, count(*) FILTER (apart = 0) AS n_hours,
           sum(if(apart = 1, length, 0)) AS path, sqrt(avg(length ** 2) / 2) AS gyration,
           max(length) AS span
    FROM pairs GROUP BY ALL
)
SELECT imsi, date, n_hours::INT AS n_hours, if(path < 0.001, 0, path) AS path_m,
       if(gyration < 0.001, 0, gyration) AS gyration_m, if(span < 0.001, 0, span) AS span_m
FROM days
