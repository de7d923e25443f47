-- uses: home_work_cells, cell_directory
WITH matrix AS (
    SELECT h.wadmpr AS home_wadmpr, h.wadmkk AS home_wadmkk, h.wadmkc AS home_wadmkc,
           w.wadmpr AS work_wadmpr, w.wadmkk AS work_wadmkk, w.wadmkc AS work_wadmkc,
           count(*) AS n_commuters,
           avg(sqrt((h.mid_x - w.mid_x) ** 2 + (h.mid_y - w.mid_y) ** 2)) AS mean_distance_m
    FROM home_work_cells
    JOIN cell_directory h ON h.grid_id = home_grid_id
    JOIN cell_directory w ON w.grid_id = work_grid_id
    WHERE home_grid_id <> work_grid_id
    GROUP BY ALL
)
SELECT *, n_commuters / sum(n_commuters) OVER (PARTITION BY home_wadmpr, home_wadmkk, home_wadmkc)
          AS share_of_home
FROM matrix
