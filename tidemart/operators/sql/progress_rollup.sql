WITH e AS (
  SELECT * FROM app_requests
  WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL
    AND (action IN ('initialize', 'run_models', 'run_query') OR (action = 'validate' AND passed))),
g AS (
  SELECT user_id, lesson_id,
         count(CASE WHEN action = 'initialize' THEN 1 END) AS n_init,
         count(CASE WHEN action = 'run_models' THEN 1 END) AS n_runs,
         count(CASE WHEN action = 'run_query' THEN 1 END) AS n_q,
         bool_or(action = 'validate') AS passed,
         max(ts) AS last_updated,
         list_sort(list_distinct(flatten(list(CASE WHEN action = 'run_models' THEN coalesce(models, []) END)
                                         FILTER (WHERE action = 'run_models')))) AS models_executed
  FROM e GROUP BY 1, 2)
SELECT user_id, lesson_id,
       CAST(CASE WHEN passed THEN 100 ELSE least(100, 20 * n_init + 20 * n_runs + 10 * n_q) END AS BIGINT) AS lesson_progress,
       CAST(n_q AS BIGINT) AS queries_run,
       coalesce(models_executed, []) AS models_executed,
       CAST(len(coalesce(models_executed, [])) AS BIGINT) AS models_count,
       list_sort(list_filter([CASE WHEN passed THEN 'lesson_completed' END,
                              CASE WHEN n_init > 0 THEN 'sandbox_initialized' END], lambda x: x IS NOT NULL)) AS completed_steps,
       CAST((CASE WHEN passed THEN 1 ELSE 0 END) + (CASE WHEN n_init > 0 THEN 1 ELSE 0 END) AS BIGINT) AS steps_count,
       last_updated
FROM g
