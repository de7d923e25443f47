-- uses: subscriber_mobility, demand_versions
WITH in_force AS (
    SELECT *
    FROM (SELECT DISTINCT date FROM subscriber_mobility)
    JOIN demand_versions ON edited_at IS NULL OR edited_at < date + INTERVAL 1 DAY
    QUALIFY row_number() OVER (
        PARTITION BY date, objectid ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
), scaled AS (
    SELECT *, (sum_device - min(sum_device) OVER ())
              / nullif(max(sum_device) OVER () - min(sum_device) OVER (), 0) AS n
    FROM subscriber_mobility JOIN in_force USING (grid_id, date)
    WHERE edit_type IS DISTINCT FROM 'delete'
)
SELECT objectid, grid_id, date, hour_class, edit_id, sum_device,
       round(try_cast((0.5 * n + 0.45 * norm_poi_minmaxdefault + 0.03 * norm_distbuiltup_invminmax
           + 0.02 * norm_distroad_invminmax)::VARCHAR AS DECIMAL(38, 24)), 3)::DOUBLE
           AS poi_attractiveness,
       CASE WHEN poi_attractiveness < 0.25 THEN 'Low'
            WHEN poi_attractiveness < 0.5 THEN 'Moderate'
            WHEN poi_attractiveness < 0.75 THEN 'High'
            WHEN poi_attractiveness >= 0.75 THEN 'Very High' END AS poi_attractiveness_class
FROM scaled
