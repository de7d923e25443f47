-- uses: scored_presence
WITH weighted AS (
    SELECT grid_id, score AS standard_score,
           unnest(['standard', 'presence', 'places', 'equal']) AS scenario,
           unnest([w[1] * n + w[2] * norm_poi_minmaxdefault + w[3] * norm_distbuiltup_invminmax
                   + w[4] * norm_distroad_invminmax
                   FOR w IN [[0.5, 0.45, 0.03, 0.02], [0.8, 0.15, 0.03, 0.02],
                             [0.2, 0.75, 0.03, 0.02], [0.25, 0.25, 0.25, 0.25]]]) AS total
    FROM scored_presence
    WHERE score IS NOT NULL
), classed AS (
    SELECT *, round(try_cast(total::VARCHAR AS DECIMAL(38, 24)), 3) AS score,
           greatest(0, least(3, floor(4 * score)))
               - greatest(0, least(3, floor(4 * standard_score))) AS change
    FROM weighted
), ranked AS (
    SELECT scenario, grid_id, count(*) AS n_rows,
           sum(score * 1000)::BIGINT / (1000 * n_rows) AS mean_index,
           count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
           rank() OVER (PARTITION BY scenario ORDER BY mean_index DESC) AS cell_rank
    FROM classed
    GROUP BY scenario, grid_id
)
SELECT *, max(cell_rank) FILTER (scenario = 'standard') OVER (PARTITION BY grid_id) - cell_rank
              AS rank_gain
FROM ranked
