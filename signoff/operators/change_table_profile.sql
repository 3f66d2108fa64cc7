-- Per change table: rows, NULL keys, repeated rows and distinct keys.
SELECT 'pull_requests' AS table_name, count(*) AS rows, count(*) FILTER (WHERE pr_id IS NULL) AS null_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pull_requests)) AS repeated_rows, count(DISTINCT pr_id) AS distinct_keys
FROM pull_requests
UNION ALL
SELECT 'workers', count(*), count(*) FILTER (WHERE worker_id IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workers)), count(DISTINCT worker_id)
FROM workers
UNION ALL
SELECT 'related_tickets', count(*), count(*) FILTER (WHERE pr_id IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM related_tickets)), count(DISTINCT pr_id)
FROM related_tickets
UNION ALL
SELECT 'work_documents', count(*), count(*) FILTER (WHERE pr_id IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_documents)), count(DISTINCT pr_id)
FROM work_documents
UNION ALL
SELECT 'work_tasks', count(*), count(*) FILTER (WHERE parent_id IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_tasks)), count(DISTINCT parent_id)
FROM work_tasks
