-- uses: hourly_cell_track, cell_directory
SELECT (4 - bit_count(grouping(wadmpr, wadmkk, wadmkc, wadmkd)))::INT AS level,
       wadmpr, wadmkk, wadmkc, wadmkd, hour_class, count(*) AS device_hours,
       count(DISTINCT imsi) AS n_subscribers, count(DISTINCT grid_id) AS n_cells
FROM hourly_cell_track JOIN cell_directory USING (grid_id)
GROUP BY hour_class, ROLLUP (wadmpr, wadmkk, wadmkc, wadmkd)
