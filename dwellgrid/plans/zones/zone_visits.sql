-- uses: ping_dwell, ping_zones
WITH marked AS (
    SELECT *, (lag(seq) OVER inside = seq - 1
               AND lag(ping_time) OVER inside >= ping_time - INTERVAL 1800 SECONDS) IS NOT TRUE
              AS enters
    FROM ping_dwell JOIN ping_zones USING (x, y)
    WINDOW inside AS (PARTITION BY zone_id, imsi ORDER BY seq)
), numbered AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY zone_id, imsi ORDER BY seq) AS visit FROM marked
)
SELECT zone_id, imsi, visit::BIGINT AS visit_no, min(ping_time) AS enter_time,
       max(ping_time) AS exit_time, count(*) AS n_pings
FROM numbered
GROUP BY ALL
