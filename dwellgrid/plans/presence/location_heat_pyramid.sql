-- uses: subscriber_location, day_parts
SELECT size_m, floor(cx / size_m)::BIGINT AS bin_x, floor(cy / size_m)::BIGINT AS bin_y, hour_class,
       count(*) AS device_hours, count(DISTINCT imsi) AS n_subscribers
FROM (SELECT *, unnest([250, 1000, 4000, 16000]) AS size_m FROM subscriber_location)
JOIN day_parts ON hour(hour_ts) BETWEEN from_hour AND to_hour
GROUP BY ALL
HAVING count(DISTINCT imsi) >= 3
