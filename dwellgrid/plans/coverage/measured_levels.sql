-- uses: cell_directory
SELECT grid_id, operator, mid_x, mid_y, avg(weighted_signal_strength_dbm) AS measured_dbm
FROM signal_crowd JOIN cell_directory USING (grid_id)
WHERE operator IS NOT NULL AND weighted_signal_strength_dbm BETWEEN -150 AND 0
GROUP BY ALL
