-- uses: zone_audiences, home_work_cells, cell_directory
WITH residents AS (
    SELECT imsi, wadmpr, wadmkk, wadmkc, count(*) OVER (PARTITION BY wadmpr, wadmkk, wadmkc) AS n
    FROM home_work_cells JOIN cell_directory ON grid_id = home_grid_id
)
SELECT zone_id, wadmpr, wadmkk, wadmkc, count(*) AS n_visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share_of_zone,
       count(*) / n AS share_of_district
FROM zone_audiences JOIN residents USING (imsi)
GROUP BY zone_id, wadmpr, wadmkk, wadmkc, n
