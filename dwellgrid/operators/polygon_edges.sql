-- uses: all_polygons
WITH each_ring AS (
    SELECT layer, id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
    FROM all_polygons WHERE usable
), ends AS (
    SELECT layer, id, ring_no, generate_subscripts(ring, 1) AS edge_no,
           unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b
    FROM each_ring
)
SELECT layer, id, ring_no, edge_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM ends
