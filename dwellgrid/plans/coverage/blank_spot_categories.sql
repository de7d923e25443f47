-- uses: signal_coverage
SELECT d.grid_id, d.local_moransi_categ, s.objectid, s.grid_id AS grid_id_signal,
       s.* EXCLUDE (objectid, grid_id),
       CASE WHEN signal_strength_category = 'P4' AND local_moransi_categ
                 IN ('High-High', 'High-Low', 'Low-High', 'Low-Low', 'Insignificant')
            THEN 'Blank Spot in ' || local_moransi_categ END AS blank_spot_status
FROM demand_grid d JOIN signal_coverage s ON s.grid_id = d.grid_id
