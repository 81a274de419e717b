SELECT user_id, list_sort(list_distinct(flatten(list(coalesce(models, []))))) AS models,
       CAST(len(list_distinct(flatten(list(coalesce(models, []))))) AS BIGINT) AS model_count
FROM app_requests WHERE action = 'run_models' AND user_id IS NOT NULL
GROUP BY user_id
