-- uses: checked_pings
SELECT imsi, ping_time, ping_time::DATE AS date, hour(ping_time)::INT AS hour,
       date_trunc('hour', ping_time) AS hour_ts,
       imsi || '_' || strftime(ping_time, '%Y-%m-%d %H:00:00') AS imsi_date,
       x, y, received_at
FROM checked_pings
WHERE reason IS NULL
