-- uses: subscriber_location, covered_points
SELECT DISTINCT id AS zone_id, imsi
FROM subscriber_location JOIN covered_points ON x = cx AND y = cy
WHERE kind = 'centre' AND layer = 'study_zones'
