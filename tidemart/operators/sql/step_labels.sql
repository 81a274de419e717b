WITH n AS (
  SELECT DISTINCT action AS name FROM app_requests WHERE action IS NOT NULL
  UNION SELECT 'sandbox_initialized' UNION SELECT 'lesson_completed')
SELECT name,
       array_to_string(list_transform(string_split(replace(name, '_', ' '), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS label
FROM n
