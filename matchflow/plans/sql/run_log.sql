-- Long run table: each parameter, the score and n_train as metrics, status and test window as parameters.
SELECT run_id, 'param' AS kind, p.name AS name, CAST(NULL AS DOUBLE) AS value_num, p.value AS value_text
FROM (SELECT run_id, unnest(params) AS p FROM model_runs)
UNION ALL
SELECT run_id, 'metric', metric, score, NULL FROM model_runs WHERE score IS NOT NULL
UNION ALL
SELECT run_id, 'metric', 'n_train', CAST(n_train AS DOUBLE), NULL FROM model_runs
UNION ALL
SELECT run_id, 'param', 'status', NULL, status FROM model_runs
UNION ALL
SELECT run_id, 'param', 'test_from', NULL, strftime(test_from, '%Y-%m-%dT%H:%M:%SZ') FROM model_runs
UNION ALL
SELECT run_id, 'param', 'test_to', NULL, strftime(test_to, '%Y-%m-%dT%H:%M:%SZ') FROM model_runs
