SELECT objectid, grid_id, wadmpr, wadmkk, wadmkc, wadmkd, operator, source,
       weighted_signal_strength_dbm AS signal_strength_dbm,
       weighted_signal_strength_category AS signal_strength_category,
       weighted_signal_strength_label AS signal_strength_label, shape
FROM signal_crowd
UNION ALL
SELECT objectid, grid_id, wadmpr, wadmkk, wadmkc, wadmkd, 'OwnNet', source,
       mean_levels_dbm, mean_levels_dbm_category, mean_levels_dbm_label, shape
FROM signal_own
