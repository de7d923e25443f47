-- uses: attractiveness_index
WITH means AS (
    SELECT wadmpr, wadmkk, hour_class, grid_id, count(*) AS n_rows,
           sum(round(poi_attractiveness * 1000)) / count(*) AS thousandths
    FROM attractiveness_index WHERE poi_attractiveness IS NOT NULL GROUP BY ALL
)
SELECT wadmpr, wadmkk, hour_class, (row_number() OVER league)::INT AS position, grid_id,
       thousandths / 1000 AS mean_index, n_rows
FROM means
WINDOW league AS (PARTITION BY wadmpr, wadmkk, hour_class ORDER BY thousandths DESC, grid_id)
QUALIFY position <= 10
