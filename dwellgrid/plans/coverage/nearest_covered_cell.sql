-- uses: cell_directory, signal_coverage, blank_cells
WITH covered AS (
    SELECT * FROM cell_directory ANTI JOIN blank_cells USING (grid_id)
    WHERE grid_id IN (SELECT grid_id FROM signal_coverage
                      WHERE operator = 'OwnNet' AND signal_strength_category IN ('P1', 'P2'))
)
SELECT b.grid_id, c.grid_id AS covered_grid_id,
       sqrt((b.mid_x - c.mid_x) ** 2 + (b.mid_y - c.mid_y) ** 2) AS distance_m
FROM (SELECT * FROM cell_directory JOIN blank_cells USING (grid_id)) b
LEFT JOIN covered c ON c.grid_id <> b.grid_id
QUALIFY row_number() OVER (PARTITION BY b.grid_id ORDER BY distance_m, c.grid_id) = 1
