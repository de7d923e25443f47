-- uses: cell_directory, cell_neighbours, subscriber_mobility
WITH cells AS (
    SELECT grid_id, coalesce(sum(sum_device), 0)::BIGINT AS device_hours,
           ln(1 + device_hours) AS value
    FROM cell_directory LEFT JOIN subscriber_mobility USING (grid_id) GROUP BY grid_id
), around AS (
    SELECT n.grid_id, count(*) AS k, avg(value) AS neighbour_mean
    FROM cell_neighbours n JOIN cells c ON c.grid_id = n.neighbour_id GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER () AS n, avg(value) OVER rest AS m,
           if(min(value) OVER rest = max(value) OVER rest, 0, var_pop(value) OVER rest) AS v
    FROM cells LEFT JOIN around USING (grid_id)
    WINDOW rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT grid_id, device_hours, coalesce(k, 0)::INT AS n_neighbours, neighbour_mean,
       (neighbour_mean - m) / nullif(sqrt(v * (n - 1 - k) / nullif(k * (n - 2), 0)), 0) AS z_score,
       CASE WHEN z_score IS NULL OR abs(z_score) < 1.645 THEN 'Insignificant'
            ELSE if(value > m, 'High-', 'Low-') || if(z_score > 0, 'High', 'Low') END AS category
FROM compared
