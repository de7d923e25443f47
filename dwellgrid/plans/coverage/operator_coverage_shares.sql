SELECT wadmpr, wadmkk, operator, count(*) AS n_rows, count(DISTINCT grid_id) AS n_cells,
       count(*) FILTER (weighted_signal_strength_category = 'P1') AS n_p1,
       count(*) FILTER (weighted_signal_strength_category = 'P2') AS n_p2,
       count(*) FILTER (weighted_signal_strength_category = 'P3') AS n_p3,
       count(*) FILTER (weighted_signal_strength_category = 'P4') AS n_p4,
       n_rows - n_p1 - n_p2 - n_p3 - n_p4 AS n_other,
       n_p4 / nullif(n_rows - n_other, 0) AS weak_share,
       avg(weighted_signal_strength_dbm) FILTER (weighted_signal_strength_dbm BETWEEN -150 AND 0)
           AS mean_dbm
FROM signal_crowd
GROUP BY wadmpr, wadmkk, operator
