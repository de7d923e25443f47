-- uses: cell_directory, cell_neighbours, blank_cells
WITH RECURSIVE reached AS (
    SELECT grid_id, grid_id AS member FROM cell_directory JOIN blank_cells USING (grid_id)
    UNION
    SELECT r.grid_id, n.neighbour_id
    FROM reached r
    JOIN cell_neighbours n ON n.grid_id = r.member
    JOIN blank_cells b ON b.grid_id = n.neighbour_id
)
SELECT grid_id, min(member) AS region_id, count(*) AS region_cells FROM reached GROUP BY grid_id
