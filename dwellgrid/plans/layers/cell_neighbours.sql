-- uses: cell_directory
SELECT a.grid_id, b.grid_id AS neighbour_id,
       sqrt((a.mid_x - b.mid_x) ** 2 + (a.mid_y - b.mid_y) ** 2) AS distance_m,
       least(a.max_x, b.max_x) = greatest(a.min_x, b.min_x)
           AND least(a.max_y, b.max_y) = greatest(a.min_y, b.min_y) AS corner_only
FROM cell_directory a
JOIN cell_directory b
  ON a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
WHERE a.grid_id <> b.grid_id
