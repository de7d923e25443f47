-- uses: blank_spot_categories
SELECT (4 - bit_count(grouping(wadmpr, wadmkk, wadmkc, wadmkd)))::INT AS level,
       wadmpr, wadmkk, wadmkc, wadmkd, operator, blank_spot_status,
       count(*) AS n_rows, count(DISTINCT grid_id) AS n_cells
FROM blank_spot_categories
WHERE blank_spot_status IS NOT NULL
GROUP BY operator, blank_spot_status, ROLLUP (wadmpr, wadmkk, wadmkc, wadmkd)
