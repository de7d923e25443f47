-- uses: subscriber_mobility
WITH typed AS (
    SELECT *, if(isodow(date) >= 6, 'weekend', 'weekday') AS day_type,
           count(DISTINCT date) OVER (PARTITION BY day_type) AS n_dates
    FROM subscriber_mobility
)
SELECT grid_id, day_type,
       sum(if(hour_class = 'Home_1', sum_device, 0)) / 6 / n_dates AS home_1,
       sum(if(hour_class = 'Commute_1', sum_device, 0)) / 2 / n_dates AS commute_1,
       sum(if(hour_class = 'Working', sum_device, 0)) / 10 / n_dates AS working,
       sum(if(hour_class = 'Commute_2', sum_device, 0)) / 3 / n_dates AS commute_2,
       sum(if(hour_class = 'Home_2', sum_device, 0)) / 3 / n_dates AS home_2,
       working / nullif(home_1, 0) AS day_night_ratio
FROM typed
GROUP BY grid_id, day_type, n_dates
