-- uses: blank_spot_categories, subscriber_mobility, attractiveness_index
WITH spots AS (
    SELECT grid_id, min(blank_spot_status) AS blank_spot_status,
           (SELECT coalesce(sum(sum_device), 0)::BIGINT FROM subscriber_mobility m
            WHERE m.grid_id = b.grid_id) AS device_hours,
           (SELECT max(poi_attractiveness) FROM attractiveness_index i
            WHERE i.grid_id = b.grid_id) AS peak_index
    FROM blank_spot_categories b
    WHERE operator = 'OwnNet' AND blank_spot_status IS NOT NULL
    GROUP BY grid_id
)
SELECT *, row_number() OVER (ORDER BY device_hours DESC, peak_index DESC NULLS LAST, grid_id)
          AS priority
FROM spots
