-- uses: demand_grid_merge, signal_coverage
SELECT d.objectid, grid_id, 'Blank Spot in ' || local_moransi_categ AS blank_spot_status,
       count(*) AS n_weak_rows, last_edit_id
FROM demand_grid_merge d JOIN signal_coverage USING (grid_id)
WHERE signal_strength_category = 'P4'
  AND local_moransi_categ IN ('High-High', 'High-Low', 'Low-High', 'Low-Low', 'Insignificant')
GROUP BY ALL
