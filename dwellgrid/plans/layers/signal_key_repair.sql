-- uses: cell_directory
WITH orphans AS (
    SELECT layer, objectid, grid_id,
           [[try_cast(regexp_extract_all(pair, '\S+') AS DOUBLE[]) FOR pair IN split(ring, ',')]
            FOR ring IN regexp_extract_all(shape, '\(([^()]*)\)', 1)] AS rings
    FROM (SELECT 'signal_own' AS layer, objectid, grid_id, shape FROM signal_own
          UNION ALL SELECT 'signal_crowd', objectid, grid_id, shape FROM signal_crowd)
    ANTI JOIN demand_grid USING (grid_id)
), placed AS (
    SELECT *, [v[1] FOR v IN flatten(rings)] AS xs, [v[2] FOR v IN flatten(rings)] AS ys,
           list_min([len(ring) FOR ring IN rings]) >= 3
               AND len([v FOR v IN flatten(rings) IF isfinite(v[1]) AND isfinite(v[2])])
                   = len(flatten(rings)) AS usable
    FROM orphans
), matched AS (
    SELECT layer, objectid, grid_id,
           (SELECT if(count(*) = 1, min(c.grid_id), NULL) FROM cell_directory c
            WHERE translate(trim(c.grid_id, ' '), small, capital)
                  = translate(trim(p.grid_id, ' '), small, capital)) AS by_spelling,
           (SELECT if(count(*) = 1, min(c.grid_id), NULL) FROM cell_directory c
            WHERE usable AND (list_min(xs) + list_max(xs)) / 2 BETWEEN min_x AND max_x
              AND (list_min(ys) + list_max(ys)) / 2 BETWEEN min_y AND max_y) AS by_shape
    FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital FROM placed) p
)
SELECT layer, objectid, grid_id, coalesce(by_spelling, by_shape) AS repaired_grid_id,
       CASE WHEN by_spelling IS NOT NULL THEN 'spelling'
            WHEN by_shape IS NOT NULL THEN 'shape' END AS basis
FROM matched
