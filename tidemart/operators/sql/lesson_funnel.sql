WITH events AS (
    SELECT user_id, lesson_id, action, passed, ts,
           row_number() OVER (PARTITION BY user_id, lesson_id ORDER BY ts, request_id) AS place
    FROM app_requests WHERE user_id IS NOT NULL AND lesson_id IS NOT NULL
), s1 AS (
    SELECT user_id, lesson_id, min(place) AS place, min(ts) AS ts, NULL::TIMESTAMPTZ AS before
    FROM events WHERE action = 'view_page' GROUP BY ALL
), s2 AS (
    SELECT e.user_id, e.lesson_id, min(e.place) AS place, min(e.ts) AS ts, any_value(s.ts) AS before
    FROM events e JOIN s1 s USING (user_id, lesson_id) WHERE e.action = 'initialize' AND e.place > s.place GROUP BY ALL
), s3 AS (
    SELECT e.user_id, e.lesson_id, min(e.place) AS place, min(e.ts) AS ts, any_value(s.ts) AS before
    FROM events e JOIN s2 s USING (user_id, lesson_id) WHERE e.action = 'run_seeds' AND e.place > s.place GROUP BY ALL
), s4 AS (
    SELECT e.user_id, e.lesson_id, min(e.place) AS place, min(e.ts) AS ts, any_value(s.ts) AS before
    FROM events e JOIN s3 s USING (user_id, lesson_id) WHERE e.action = 'run_models' AND e.place > s.place GROUP BY ALL
), s5 AS (
    SELECT e.user_id, e.lesson_id, min(e.place) AS place, min(e.ts) AS ts, any_value(s.ts) AS before
    FROM events e JOIN s4 s USING (user_id, lesson_id) WHERE e.action = 'run_query' AND e.place > s.place GROUP BY ALL
), s6 AS (
    SELECT e.user_id, e.lesson_id, min(e.place) AS place, min(e.ts) AS ts, any_value(s.ts) AS before
    FROM events e JOIN s5 s USING (user_id, lesson_id) WHERE e.action = 'validate' AND e.passed AND e.place > s.place GROUP BY ALL
), reached AS (
    SELECT 1 AS step, lesson_id, ts, before FROM s1
    UNION ALL SELECT 2 AS step, lesson_id, ts, before FROM s2
    UNION ALL SELECT 3 AS step, lesson_id, ts, before FROM s3
    UNION ALL SELECT 4 AS step, lesson_id, ts, before FROM s4
    UNION ALL SELECT 5 AS step, lesson_id, ts, before FROM s5
    UNION ALL SELECT 6 AS step, lesson_id, ts, before FROM s6
), steps AS (
    SELECT unnest(range(1, 7)) AS step,
           unnest(['view_page', 'initialize', 'run_seeds', 'run_models', 'run_query', 'validate']) AS action
), lessons AS (
    SELECT DISTINCT lesson_id FROM events
)
SELECT lesson_id, step, action, count(r.ts) AS learners, median(epoch_us(r.ts) - epoch_us(r.before)) / 3.6e9 AS median_hours
FROM lessons CROSS JOIN steps LEFT JOIN reached r USING (lesson_id, step)
GROUP BY ALL
