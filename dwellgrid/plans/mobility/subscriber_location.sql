-- uses: ping_dwell
SELECT imsi, date_trunc('hour', ping_time) AS hour_ts,
       imsi || '_' || strftime(ping_time, '%Y-%m-%d %H:00:00') AS imsi_date,
       sum(x * duration) / sum(duration) AS cx, sum(y * duration) / sum(duration) AS cy,
       sum(duration)::BIGINT AS sum_weight, count(*) AS n_pings
FROM ping_dwell
GROUP BY ALL
HAVING sum(duration) > 0
