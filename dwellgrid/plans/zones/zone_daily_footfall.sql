-- uses: ping_dwell, ping_zones
SELECT zone_id, ping_time::DATE AS date, count(*) AS n_pings,
       count(DISTINCT imsi) AS n_subscribers, sum(duration)::BIGINT AS dwell_seconds
FROM ping_dwell JOIN ping_zones USING (x, y)
GROUP BY ALL
