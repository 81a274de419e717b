WITH e AS (
  SELECT * FROM app_requests
  WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL
    AND (action IN ('initialize', 'run_models', 'run_query') OR (action = 'validate' AND passed))),
p AS (
  SELECT user_id, lesson_id,
         CASE WHEN bool_or(action = 'validate') THEN 100
              ELSE least(100, 20 * count(CASE WHEN action = 'initialize' THEN 1 END)
                              + 20 * count(CASE WHEN action = 'run_models' THEN 1 END)
                              + 10 * count(CASE WHEN action = 'run_query' THEN 1 END)) END AS progress
  FROM e GROUP BY 1, 2),
learners AS (SELECT DISTINCT user_id FROM app_requests WHERE user_id IS NOT NULL),
lessons AS (SELECT unnest(['commerce', 'payments', 'retail', 'energy']) AS lesson_id),
grid AS (
  SELECT l.user_id, s.lesson_id, coalesce(p.progress, 0) AS progress
  FROM learners l CROSS JOIN lessons s LEFT JOIN p ON p.user_id = l.user_id AND p.lesson_id = s.lesson_id)
SELECT user_id, CAST(count(*) AS BIGINT) AS total_lessons,
       CAST(count(CASE WHEN progress = 100 THEN 1 END) AS BIGINT) AS completed_lessons,
       CAST(count(CASE WHEN progress > 0 AND progress < 100 THEN 1 END) AS BIGINT) AS in_progress_lessons
FROM grid GROUP BY user_id
