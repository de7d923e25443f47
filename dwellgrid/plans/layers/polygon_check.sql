-- uses: all_polygons, polygon_edges
WITH starts AS (
    SELECT layer, id, ring_no, x1 AS x, y1 AS y FROM polygon_edges WHERE edge_no = 1
), rays AS (
    SELECT s.*, e.ring_no AS other_no, x1, y1, x2, y2,
           (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM starts s JOIN polygon_edges e USING (layer, id)
), ring_pairs AS (
    SELECT layer, id, ring_no, other_no, abs(sum(side)) / 2 AS area,
           sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS length,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
               AND NOT bool_or(side = 0 AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0)
               AS inside
    FROM rays GROUP BY layer, id, ring_no, other_no
), signed AS (
    SELECT *, 1 - 2 * (sum(inside::INT) OVER (PARTITION BY layer, id, ring_no) % 2) AS factor
    FROM ring_pairs QUALIFY ring_no = other_no
), measures AS (
    SELECT layer, id, sum(length) AS perimeter, sum(factor * area) AS area FROM signed GROUP BY ALL
)
SELECT layer, id AS feature_id,
       CASE WHEN coalesce(len(rings), 0) = 0 THEN 'missing'
            WHEN NOT usable THEN 'broken'
            WHEN len([r FOR r IN rings IF r[1] <> r[-1]]) > 0 THEN 'unclosed'
            ELSE 'ok' END AS status,
       if(usable, len(flatten(rings)), NULL)::INT AS n_vertices, perimeter, area
FROM all_polygons LEFT JOIN measures USING (layer, id)
WHERE layer <> 'demand_grid'
