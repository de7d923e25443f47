-- uses: attractiveness_index
SELECT poi_domcategory, hour_class, count(DISTINCT grid_id) AS n_cells,
       sum(sum_device)::BIGINT AS device_hours,
       count(*) FILTER (poi_attractiveness_class = 'Low') AS n_low,
       count(*) FILTER (poi_attractiveness_class = 'Moderate') AS n_moderate,
       count(*) FILTER (poi_attractiveness_class = 'High') AS n_high,
       count(*) FILTER (poi_attractiveness_class = 'Very High') AS n_very_high,
       count(*) FILTER (poi_attractiveness_class IS NULL) AS n_unscored,
       avg(poi_attractiveness) AS mean_index, median(poi_attractiveness) AS median_index
FROM attractiveness_index
GROUP BY ALL
