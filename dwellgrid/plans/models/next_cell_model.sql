-- uses: hourly_cell_track
WITH transitions AS (
    SELECT a.*, b.grid_id AS destination,
           b.hour_ts::DATE >= (SELECT max(hour_ts)::DATE - 2 FROM hourly_cell_track) AS is_test
    FROM hourly_cell_track a
    JOIN hourly_cell_track b ON b.imsi = a.imsi AND b.hour_ts = a.hour_ts + INTERVAL 1 HOUR
), personal AS (
    SELECT imsi, hour_class, grid_id, destination,
           count(*) / sum(count(*)) OVER (PARTITION BY imsi, hour_class, grid_id) AS share
    FROM transitions WHERE NOT is_test GROUP BY imsi, hour_class, grid_id, destination
    QUALIFY row_number() OVER (
        PARTITION BY imsi, hour_class, grid_id ORDER BY count(*) DESC, destination) = 1
), general AS (
    SELECT grid_id, destination, count(*) / sum(count(*)) OVER (PARTITION BY grid_id) AS share
    FROM transitions WHERE NOT is_test GROUP BY grid_id, destination
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY count(*) DESC, destination) = 1
)
SELECT imsi, hour_ts, grid_id, t.destination AS actual_grid_id,
       coalesce(p.destination, g.destination, grid_id) AS predicted_grid_id,
       CASE WHEN p.share > 0 THEN 'personal' WHEN g.share > 0 THEN 'cell' ELSE 'stay' END AS basis,
       coalesce(p.share, g.share) AS probability
FROM transitions t
LEFT JOIN personal p USING (imsi, hour_class, grid_id)
LEFT JOIN general g USING (grid_id)
WHERE is_test
