-- uses: location_cell_matches, day_parts
WITH counts AS (
    SELECT grid_id, hour_ts::DATE AS date, day_parts.*, count(*) AS sum_device
    FROM location_cell_matches JOIN day_parts ON hour(hour_ts) BETWEEN from_hour AND to_hour
    WHERE grid_id IS NOT NULL
    GROUP BY ALL
)
SELECT grid_id, date, hour_class, datetime_class,
       strftime(date + to_hours(from_hour - 7), '%Y-%m-%d %H:%M:%S') AS start_date_time_utc,
       strftime(date + to_hours(to_hour - 7), '%Y-%m-%d %H:%M:%S') AS end_date_time_utc,
       sum_device,
       (rank() OVER (PARTITION BY grid_id, date ORDER BY sum_device))::INT AS relative_value
FROM counts
