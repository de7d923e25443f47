-- uses: subscriber_stays, home_work_cells
WITH near AS (
    SELECT imsi, first_hour, n_hours, poi_id, category,
           sqrt((s.x - p.x) ** 2 + (s.y - p.y) ** 2) AS distance
    FROM subscriber_stays s
    JOIN home_work_cells USING (imsi)
    JOIN points_of_interest p ON p.x BETWEEN s.x - 201 AND s.x + 201 AND isfinite(p.y)
    WHERE grid_id IS DISTINCT FROM home_grid_id AND distance <= 200
    QUALIFY distance <= min(distance) OVER (PARTITION BY imsi, first_hour) + 0.000001
), visits AS (
    SELECT * FROM near QUALIFY poi_id = min(poi_id) OVER (PARTITION BY imsi, first_hour)
), visitors AS (
    SELECT poi_id, category, count(*) AS n, sum(n_hours) AS n_hours,
           count(DISTINCT first_hour::DATE) AS n_dates
    FROM visits
    GROUP BY poi_id, category, imsi
)
SELECT poi_id, category, sum(n)::BIGINT AS n_visits, sum(n_hours)::BIGINT AS visit_hours,
       count(*) AS n_visitors, count(*) FILTER (n_dates > 1) AS n_repeat_visitors
FROM visitors
GROUP BY ALL
