-- uses: cell_directory, measured_levels
WITH sources AS (
    SELECT c.grid_id, operator, measured_dbm,
           sqrt((c.mid_x - m.mid_x) ** 2 + (c.mid_y - m.mid_y) ** 2) AS d
    FROM cell_directory c
    JOIN measured_levels m ON m.mid_x BETWEEN c.mid_x - 3001 AND c.mid_x + 3001
)
SELECT grid_id, operator, count(*)::INT AS n_sources,
       sum(measured_dbm / greatest(d, 1) ** 2) / sum(1 / greatest(d, 1) ** 2) AS estimated_dbm
FROM sources ANTI JOIN measured_levels USING (grid_id, operator)
WHERE d <= 3000
GROUP BY ALL
