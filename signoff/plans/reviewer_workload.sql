-- Per upper-cased reviewer: tasks held, closed, passed, requests and last close.
SELECT upper(assignee_id) AS assignee_upper, count(*) AS tasks,
    count(*) FILTER (WHERE status = 'Closed') AS closed,
    count(*) FILTER (WHERE status = 'Closed' AND status_reason = 'Success') AS successful,
    count(DISTINCT parent_id) AS requests,
    max(closed_date_time) AS last_closed
FROM work_tasks WHERE assignee_id IS NOT NULL
GROUP BY upper(assignee_id)
