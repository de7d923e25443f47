WITH levels AS (
    SELECT grid_id, operator, max(weighted_signal_strength_dbm) AS dbm
    FROM signal_crowd
    WHERE grid_id IS NOT NULL AND operator IS NOT NULL
      AND weighted_signal_strength_dbm BETWEEN -150 AND 0
    GROUP BY ALL
)
SELECT grid_id, count(*)::INT AS n_operators, own_dbm,
       (1 + sum((dbm > own_dbm)::INT))::INT AS own_rank,
       first(operator ORDER BY dbm DESC, operator) FILTER (operator <> 'OwnNet') AS best_rival,
       max(dbm) FILTER (operator <> 'OwnNet') AS rival_dbm
FROM levels
LEFT JOIN (SELECT grid_id, dbm AS own_dbm FROM levels WHERE operator = 'OwnNet') USING (grid_id)
GROUP BY grid_id, own_dbm
