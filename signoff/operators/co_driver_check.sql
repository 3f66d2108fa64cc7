-- Per request, author and impact: a closed co-driver task by someone else, else waived for medium impact.
SELECT r.pr_id, r.author_id, r.impact,
    CASE WHEN EXISTS (
        SELECT 1 FROM work_tasks t
        WHERE t.parent_id = r.pr_id AND t.task_name LIKE '%co-driver'
          AND t.status = 'Closed' AND t.assignee_id <> r.author_id
    ) THEN 'PRESENT'
    WHEN r.impact = 'Medium' THEN 'NOT REQUIRED' ELSE 'MISSING' END AS co_driver
FROM (SELECT DISTINCT pr_id, author_id, impact FROM pull_requests) r
