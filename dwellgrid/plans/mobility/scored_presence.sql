-- uses: subscriber_mobility
WITH scaled AS (
    SELECT *, (sum_device - min(sum_device) OVER ())
              / nullif(max(sum_device) OVER () - min(sum_device) OVER (), 0) AS n
    FROM subscriber_mobility JOIN demand_grid USING (grid_id)
)
SELECT *,
       -- By way of text, so that rounding half up sees the decimal digits.
       round(try_cast((0.5 * n + 0.45 * norm_poi_minmaxdefault + 0.03 * norm_distbuiltup_invminmax
           + 0.02 * norm_distroad_invminmax)::VARCHAR AS DECIMAL(38, 24)), 3)::DOUBLE AS score,
       CASE WHEN score < 0.25 THEN 'Low' WHEN score < 0.5 THEN 'Moderate'
            WHEN score < 0.75 THEN 'High' WHEN score >= 0.75 THEN 'Very High' END AS score_class
FROM scaled
