-- uses: covered_points
SELECT x, y, id AS zone_id FROM covered_points WHERE kind = 'ping' AND layer = 'study_zones'
