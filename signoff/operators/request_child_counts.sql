-- Per request: child rows in each table and the size of a naive join of all three.
WITH r AS (SELECT DISTINCT pr_id FROM pull_requests),
c AS (
    SELECT r.pr_id,
        (SELECT count(*) FROM related_tickets t WHERE t.pr_id = r.pr_id) AS tickets,
        (SELECT count(*) FROM work_documents d WHERE d.pr_id = r.pr_id) AS documents,
        (SELECT count(*) FROM work_tasks k WHERE k.parent_id = r.pr_id) AS tasks
    FROM r
)
SELECT pr_id, tickets, documents, tasks, greatest(tickets, 1) * greatest(documents, 1) * greatest(tasks, 1) AS joined_rows
FROM c
