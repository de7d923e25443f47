WITH model AS (
    SELECT * FROM signal_own WHERE mean_levels_dbm BETWEEN -150 AND 0
    QUALIFY objectid = max(objectid) OVER (PARTITION BY grid_id)
), crowd AS (
    SELECT * FROM signal_crowd
    WHERE operator = 'OwnNet' AND weighted_signal_strength_dbm BETWEEN -150 AND 0
    QUALIFY objectid = max(objectid) OVER (PARTITION BY grid_id)
), errors AS (
    SELECT model.wadmpr, mean_levels_dbm_category AS model_category,
           weighted_signal_strength_category AS crowd_category, count(*) AS n_cells,
           avg(mean_levels_dbm - weighted_signal_strength_dbm) AS bias_db,
           sqrt(avg((mean_levels_dbm - weighted_signal_strength_dbm) ** 2)) AS rmse_db
    FROM model JOIN crowd USING (grid_id) GROUP BY ALL
)
SELECT * REPLACE (if(abs(bias_db) < 1e-6, 0, bias_db) AS bias_db,
                  if(rmse_db < 1e-6, 0, rmse_db) AS rmse_db)
FROM errors
