WITH layers AS (
    SELECT 'aoi_cells' AS layer, objectid AS id, rings FROM aoi_cells
    UNION ALL SELECT 'study_zones', zone_id, rings FROM study_zones
    UNION ALL SELECT 'demand_grid', objectid, rings FROM demand_grid
)
SELECT *,
       coalesce(len(rings) > 0
           AND len([r FOR r IN rings IF r IS NULL OR len(r) < 3]) = 0
           AND len([v FOR v IN flatten(rings) IF isfinite(v.x) AND isfinite(v.y)])
               = len(flatten(rings)), false) AS usable,
       list_min([v.x FOR v IN flatten(rings)]) AS min_x,
       list_min([v.y FOR v IN flatten(rings)]) AS min_y,
       list_max([v.x FOR v IN flatten(rings)]) AS max_x,
       list_max([v.y FOR v IN flatten(rings)]) AS max_y
FROM layers
