SELECT *
FROM (VALUES
    ('Home_1', 0, 5, 'Time: 00.00 - 06.00'),
    ('Commute_1', 6, 7, 'Time: 06.00 - 08.00'),
    ('Working', 8, 17, 'Time: 08.00 - 18.00'),
    ('Commute_2', 18, 20, 'Time: 18.00 - 21.00'),
    ('Home_2', 21, 23, 'Time: 21.00 - 24.00')
) AS parts (hour_class, from_hour, to_hour, datetime_class)
