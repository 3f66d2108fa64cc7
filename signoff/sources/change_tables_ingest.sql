-- Rows read from and written for each change table.
SELECT 'pull_requests' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM pull_requests
UNION ALL SELECT 'workers', count(*), count(*) FROM workers
UNION ALL SELECT 'related_tickets', count(*), count(*) FROM related_tickets
UNION ALL SELECT 'work_documents', count(*), count(*) FROM work_documents
UNION ALL SELECT 'work_tasks', count(*), count(*) FROM work_tasks
