WITH fields AS (
    SELECT *, try_cast(
        regexp_extract(date_time, '^ *(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\D|$)',
                       ['year', 'month', 'day', 'hour', 'minute', 'second'])
        AS STRUCT(year INT, month INT, day INT, hour INT, minute INT, second INT)) AS f
    FROM pings
), timed AS (
    SELECT * EXCLUDE (f),
           CASE WHEN f.year > 0 AND f.hour < 24 AND f.minute < 60 AND f.second < 60
                THEN try_cast(printf('%04d-%d-%d', f.year, f.month, f.day) AS DATE)
                     + to_seconds(f.hour * 3600 + f.minute * 60 + f.second)
           END AS ping_time
    FROM fields
)
SELECT *,
       CASE WHEN imsi IS NULL THEN 'no_imsi'
            WHEN ping_time IS NULL THEN 'bad_time'
            WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'bad_position' END AS reason
FROM timed
