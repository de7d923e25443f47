-- uses: ping_dwell, road_edges, day_parts
WITH offsets AS (
    SELECT x, y, road_id, x - x1 AS px, y - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS along,
           sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) AS distance
    FROM (SELECT DISTINCT x, y FROM ping_dwell)
    JOIN road_edges ON x BETWEEN least(x1, x2) - 101 AND greatest(x1, x2) + 101
                   AND y BETWEEN least(y1, y2) - 101 AND greatest(y1, y2) + 101
), tied AS (
    SELECT * FROM offsets WHERE distance <= 100
    QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 0.000001
)
SELECT road_id, ping_time::DATE AS date, hour_class, road_class, count(*) AS n_pings,
       count(DISTINCT imsi) AS n_subscribers, sum(duration)::BIGINT AS dwell_seconds
FROM ping_dwell
JOIN (SELECT x, y, min(road_id) AS road_id FROM tied GROUP BY x, y) USING (x, y)
JOIN roads USING (road_id)
JOIN day_parts ON hour(ping_time) BETWEEN from_hour AND to_hour
GROUP BY ALL
