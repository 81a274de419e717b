WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC NULLS LAST) AS rn FROM conversations),
k AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS kept FROM r WHERE rn <= 3)
SELECT conv_id, turn, CAST(kept - rn + 1 AS BIGINT) AS position, coalesce(role, 'user') AS role,
       coalesce(text, '') AS text
FROM k
