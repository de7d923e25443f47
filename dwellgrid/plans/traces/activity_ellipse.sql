-- uses: subscriber_location
WITH means AS (
    SELECT imsi, sum(sum_weight) AS total,
           sum(cx * sum_weight) / sum(sum_weight) AS mx,
           sum(cy * sum_weight) / sum(sum_weight) AS my
    FROM subscriber_location GROUP BY imsi
), moments AS (
    SELECT imsi, mx, my, count(*) AS n_hours,
           sum(sum_weight * (cx - mx) ** 2 / total) AS xx,
           sum(sum_weight * (cy - my) ** 2 / total) AS yy,
           sum(sum_weight * (cx - mx) * (cy - my) / total) AS xy
    FROM subscriber_location JOIN means USING (imsi) GROUP BY ALL
), axes AS (
    SELECT *, (xx + yy + sqrt((xx - yy) ** 2 + 4 * xy ** 2)) / 2 AS large, xx + yy - large AS small
    FROM moments
)
SELECT imsi, n_hours, mx AS cx, my AS cy,
       CASE WHEN large < 1 THEN 0 ELSE sqrt(large) END AS major_m,
       CASE WHEN small < 1 THEN 0 ELSE sqrt(small) END AS minor_m,
       CASE WHEN major_m - minor_m >= 1
            THEN (degrees(atan2(2 * xy, xx - yy)) / 2 + 180) % 180 END AS angle
FROM axes
