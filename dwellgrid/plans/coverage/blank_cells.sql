-- uses: signal_coverage
SELECT DISTINCT grid_id
FROM signal_coverage
WHERE operator = 'OwnNet' AND signal_strength_category = 'P4' AND grid_id IS NOT NULL
