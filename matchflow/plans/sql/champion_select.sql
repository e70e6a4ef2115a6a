-- Scored runs per model key in (run_at, run_id) order: promoted when first or strictly better than the best earlier score.
WITH ok AS (
    SELECT run_id, model_key, metric, score,
           CASE WHEN metric IN ('log_loss', 'mae')
                THEN min(score) OVER w ELSE max(score) OVER w END AS previous_score
    FROM model_runs
    WHERE status = 'ok' AND score IS NOT NULL
    WINDOW w AS (PARTITION BY model_key ORDER BY run_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_id, model_key, score,
       previous_score IS NULL OR (CASE WHEN metric IN ('log_loss', 'mae') THEN score < previous_score ELSE score > previous_score END) AS promoted,
       previous_score
FROM ok
