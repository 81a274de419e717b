WITH n AS (SELECT DISTINCT user_name FROM app_requests WHERE user_name IS NOT NULL),
s AS (SELECT user_name, 'learner_' || substr(sha256(user_name), 1, 8) AS schema_name FROM n)
SELECT user_name, schema_name, count(*) OVER (PARTITION BY schema_name) > 1 AS collides FROM s
