-- Child rows whose request key matches no request, per table and key.
SELECT 'related_tickets' AS table_name, pr_id AS request_key, count(*) AS orphan_rows
FROM related_tickets c WHERE NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.pr_id = c.pr_id) GROUP BY pr_id
UNION ALL
SELECT 'work_documents', pr_id, count(*)
FROM work_documents c WHERE NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.pr_id = c.pr_id) GROUP BY pr_id
UNION ALL
SELECT 'work_tasks', parent_id, count(*)
FROM work_tasks c WHERE NOT EXISTS (SELECT 1 FROM pull_requests p WHERE p.pr_id = c.parent_id) GROUP BY parent_id
