-- uses: polygon_edges, covered_points
WITH z AS (SELECT * FROM polygon_edges WHERE layer = 'study_zones'),
c AS (SELECT * FROM polygon_edges WHERE layer = 'aoi_cells'),
v AS (SELECT * FROM covered_points WHERE kind = 'vertex'),
pairs AS (
    SELECT z.id AS zone_id, c.id AS objectid
    FROM z JOIN c
      ON least(z.x1, z.x2) <= greatest(c.x1, c.x2) AND least(c.x1, c.x2) <= greatest(z.x1, z.x2)
     AND least(z.y1, z.y2) <= greatest(c.y1, c.y2) AND least(c.y1, c.y2) <= greatest(z.y1, z.y2)
    WHERE sign((z.x2 - z.x1) * (c.y1 - z.y1) - (z.y2 - z.y1) * (c.x1 - z.x1))
        * sign((z.x2 - z.x1) * (c.y2 - z.y1) - (z.y2 - z.y1) * (c.x2 - z.x1)) <= 0
      AND sign((c.x2 - c.x1) * (z.y1 - c.y1) - (c.y2 - c.y1) * (z.x1 - c.x1))
        * sign((c.x2 - c.x1) * (z.y2 - c.y1) - (c.y2 - c.y1) * (z.x2 - c.x1)) <= 0
    UNION SELECT z.id, v.id FROM z JOIN v ON v.x = z.x1 AND v.y = z.y1 AND v.layer = 'aoi_cells'
    UNION SELECT v.id, c.id FROM c JOIN v ON v.x = c.x1 AND v.y = c.y1 AND v.layer = 'study_zones'
)
SELECT zone_id, objectid, grid_id FROM pairs JOIN aoi_cells USING (objectid)
