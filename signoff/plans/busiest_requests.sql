-- The twenty requests with the most work documents, with their task counts.
WITH d AS (SELECT pr_id, count(*) AS documents FROM work_documents GROUP BY pr_id),
top AS (SELECT pr_id, documents FROM d ORDER BY documents DESC, pr_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY documents DESC, pr_id) AS INT) AS position, t.pr_id, t.documents,
    (SELECT count(*) FROM work_tasks k WHERE k.parent_id = t.pr_id) AS tasks
FROM top t
