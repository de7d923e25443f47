-- uses: subscriber_mobility
WITH calendar AS (
    SELECT grid_id, unnest((SELECT list(DISTINCT date) FROM subscriber_mobility)) AS date,
           hour_class
    FROM (SELECT DISTINCT grid_id, hour_class FROM subscriber_mobility)
), series AS (
    SELECT calendar.*, coalesce(sum_device, 0) AS sum_device
    FROM calendar LEFT JOIN subscriber_mobility USING (grid_id, date, hour_class)
)
SELECT *, median(sum_device::DOUBLE) OVER cell AS usual,
       mad(sum_device::DOUBLE) OVER cell AS spread,
       (sum_device - usual) / greatest(spread, 1) AS score
FROM series
WINDOW cell AS (PARTITION BY grid_id, hour_class)
QUALIFY score >= 4
