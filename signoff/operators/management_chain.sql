-- Each worker's chain of managers to its end: how it ends, its depth and its last record.
WITH RECURSIVE walk(start_id, cur, depth, path) AS (
    SELECT worker_id, worker_id, 0, [worker_id] FROM workers
    UNION ALL
    SELECT w.start_id, m.worker_id, w.depth + 1, list_append(w.path, m.worker_id)
    FROM walk w
    JOIN workers c ON c.worker_id = w.cur
    JOIN workers m ON m.worker_id = c.manager_worker_id
    WHERE NOT list_contains(w.path, m.worker_id)
), last AS (
    SELECT start_id, arg_max(cur, depth) AS last_id, max(depth) AS depth FROM walk GROUP BY start_id
), ended AS (
    SELECT l.start_id, l.last_id, l.depth,
        CASE WHEN c.manager_worker_id IS NULL THEN 'top'
             WHEN NOT EXISTS (SELECT 1 FROM workers m WHERE m.worker_id = c.manager_worker_id) THEN 'dangling'
             ELSE 'cycle' END AS status
    FROM last l JOIN workers c ON c.worker_id = l.last_id
)
SELECT start_id AS worker_id, status,
    CASE WHEN status <> 'cycle' THEN CAST(depth AS INT) END AS depth,
    CASE WHEN status <> 'cycle' THEN last_id END AS top_worker_id
FROM ended
