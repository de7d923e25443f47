-- uses: valid_pings, subscriber_location, all_polygons, polygon_edges
WITH points AS (
    SELECT 'ping' AS kind, x, y FROM valid_pings
    UNION ALL SELECT 'centre', cx, cy FROM subscriber_location
    UNION ALL SELECT 'vertex', x1, y1 FROM polygon_edges WHERE layer <> 'demand_grid'
), in_boxes AS (
    SELECT DISTINCT kind, layer, id, x, y
    FROM points JOIN all_polygons ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
), rays AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM in_boxes JOIN polygon_edges USING (layer, id)
    WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT kind, layer, id, x, y
FROM rays
GROUP BY kind, layer, id, x, y
HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
