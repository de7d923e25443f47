-- uses: hourly_cell_track, home_work_cells, blank_cells
WITH in_blank AS (
    SELECT imsi, hour_ts - to_hours(row_number() OVER (PARTITION BY imsi ORDER BY hour_ts)) AS run
    FROM hourly_cell_track JOIN blank_cells USING (grid_id)
), runs AS (
    SELECT imsi, count(*) AS n FROM in_blank GROUP BY imsi, run
)
SELECT imsi, total_hours, coalesce(sum(n), 0)::BIGINT AS blank_hours,
       blank_hours / total_hours AS blank_share, coalesce(max(n), 0)::INT AS longest_run,
       CASE WHEN home_grid_id IS NOT NULL
            THEN home_grid_id IN (SELECT grid_id FROM blank_cells) END AS home_is_blank
FROM home_work_cells LEFT JOIN runs USING (imsi)
GROUP BY imsi, total_hours, home_grid_id
