-- Per request and author: a closed, successful senior team review by someone other than the author.
SELECT r.pr_id, r.author_id,
    CASE WHEN EXISTS (
        SELECT 1 FROM work_tasks t
        WHERE t.parent_id = r.pr_id AND t.task_name = 'Senior Team Review'
          AND t.status = 'Closed' AND t.status_reason = 'Success' AND t.assignee_id <> r.author_id
    ) THEN 'PRESENT' ELSE 'MISSING' END AS senior_team_review
FROM (SELECT DISTINCT pr_id, author_id FROM pull_requests) r
