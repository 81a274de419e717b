WITH runs AS (
  SELECT DISTINCT request_id, ts, user_id, lesson_id, m AS model_name
  FROM (SELECT request_id, ts, user_id, lesson_id, unnest(models) AS m FROM app_requests
        WHERE action = 'run_models' AND user_id IS NOT NULL AND lesson_id IS NOT NULL)
  WHERE m IS NOT NULL),
edits AS (
  SELECT request_id, ts, user_id, lesson_id, model_name, body FROM app_requests
  WHERE action = 'save_model' AND user_id IS NOT NULL AND lesson_id IS NOT NULL AND model_name IS NOT NULL),
matched AS (
  SELECT r.request_id, r.user_id, r.lesson_id, r.model_name,
         arg_max_null(e.body, (e.ts, e.request_id)) AS resolved_sql,
         arg_max(e.request_id, (e.ts, e.request_id)) AS edit_request_id
  FROM runs r LEFT JOIN edits e
    ON e.user_id = r.user_id AND e.lesson_id = r.lesson_id AND e.model_name = r.model_name AND e.ts <= r.ts
  GROUP BY 1, 2, 3, 4)
SELECT request_id, user_id, lesson_id, model_name, resolved_sql, edit_request_id IS NULL AS uses_default,
       edit_request_id
FROM matched
