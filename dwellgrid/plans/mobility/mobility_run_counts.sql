-- uses: valid_pings, subscriber_location, location_cell_matches, attractiveness_index
SELECT 'loaded' AS stage, count(*) AS n_rows FROM pings
UNION ALL SELECT 'valid', count(*) FROM valid_pings
UNION ALL SELECT 'located', count(*) FROM subscriber_location
UNION ALL SELECT 'matched', count(*) FROM location_cell_matches
UNION ALL SELECT 'normalised', count(*) FROM scored_presence
UNION ALL SELECT 'indexed', count(*) FROM attractiveness_index
