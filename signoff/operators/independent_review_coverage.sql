-- Per request and author: closed tasks, those done by someone else, and those done by the author.
SELECT r.pr_id, r.author_id,
    (SELECT count(*) FROM work_tasks t WHERE t.parent_id = r.pr_id AND t.status = 'Closed') AS closed_tasks,
    (SELECT count(*) FROM work_tasks t WHERE t.parent_id = r.pr_id AND t.status = 'Closed'
        AND t.assignee_id <> r.author_id) AS independent_closed,
    (SELECT count(*) FROM work_tasks t WHERE t.parent_id = r.pr_id AND t.status = 'Closed'
        AND t.assignee_id = r.author_id) AS self_closed
FROM (SELECT DISTINCT pr_id, author_id FROM pull_requests) r
