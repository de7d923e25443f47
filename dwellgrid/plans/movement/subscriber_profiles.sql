-- uses: hourly_cell_track, home_work_cells, subscriber_stays, daily_travel_range, activity_ellipse
WITH shares AS (
    SELECT imsi, count(*) / sum(count(*)) OVER (PARTITION BY imsi) AS p
    FROM hourly_cell_track
    GROUP BY imsi, grid_id
)
SELECT e.imsi, n_hours,
       (SELECT count(*) FROM daily_travel_range d WHERE d.imsi = e.imsi) AS n_days, major_m,
       (SELECT median(path_m) FROM daily_travel_range d WHERE d.imsi = e.imsi) AS median_path_m,
       home_grid_id, work_grid_id,
       (SELECT count(*) FROM subscriber_stays s WHERE s.imsi = e.imsi) AS n_stays,
       (SELECT count(*) FROM shares s WHERE s.imsi = e.imsi) AS n_cells,
       (SELECT sum(-p * log2(p)) FROM shares s WHERE s.imsi = e.imsi) AS cell_entropy
FROM activity_ellipse e LEFT JOIN home_work_cells USING (imsi)
