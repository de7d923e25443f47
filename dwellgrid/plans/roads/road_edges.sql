WITH each_path AS (
    SELECT road_id, unnest(paths) AS path
    FROM roads
    WHERE len([p FOR p IN paths IF p IS NULL OR len(p) < 2]) = 0
      AND len([v FOR v IN flatten(paths) IF isfinite(v.x) AND isfinite(v.y)]) = len(flatten(paths))
), ends AS (
    SELECT road_id, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM each_path
)
SELECT road_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM ends
