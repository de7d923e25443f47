-- uses: scored_presence
SELECT wadmpr, wadmkk, wadmkc, wadmkd, grid_id, hour_class, datetime_class, start_date_time_utc,
       end_date_time_utc, sum_device, relative_value, poi_domcategory, score AS poi_attractiveness,
       score_class AS poi_attractiveness_class, shape__area, shape__length
FROM scored_presence
