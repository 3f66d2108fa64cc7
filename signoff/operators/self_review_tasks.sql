-- Tasks whose assignee is their request's author up to case, and whether an exact spelling matches.
SELECT t.task_id, t.parent_id, t.task_name, t.status, t.assignee_id,
    CASE WHEN bool_or(p.author_id = t.assignee_id) THEN 'EXACT' ELSE 'CASE_ONLY' END AS "match"
FROM work_tasks t
JOIN pull_requests p ON p.pr_id = t.parent_id AND upper(p.author_id) = upper(t.assignee_id)
GROUP BY t.task_id, t.parent_id, t.task_name, t.status, t.assignee_id
