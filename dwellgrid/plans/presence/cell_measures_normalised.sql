-- uses: subscriber_mobility
WITH cells AS (
    SELECT grid_id, sum(sum_device)::BIGINT AS h, max(sum_device) AS p, count(DISTINCT date) AS d
    FROM subscriber_mobility GROUP BY grid_id
)
SELECT grid_id, h AS device_hours, p AS peak_device, d AS active_days,
       (h - min(h) OVER ()) / nullif(max(h) OVER () - min(h) OVER (), 0) AS norm_device_hours,
       (p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0) AS norm_peak_device,
       (d - min(d) OVER ()) / nullif(max(d) OVER () - min(d) OVER (), 0) AS norm_active_days
FROM cells
