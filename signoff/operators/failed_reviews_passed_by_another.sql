WITH reviews AS (
  SELECT * FROM work_tasks
  WHERE status = 'Closed' AND (task_name LIKE '%Team Review' OR task_name LIKE '%co-driver') AND assignee_id <> 'NS' AND closed_date_time IS NOT NULL
)
SELECT f.task_id, f.parent_id, f.task_name, f.assignee_id, f.closed_date_time, p.task_id, p.assignee_id, p.closed_date_time
FROM reviews f JOIN reviews p ON f.parent_id = p.parent_id AND f.task_name = p.task_name
  AND p.closed_date_time > f.closed_date_time AND upper(p.assignee_id) <> upper(f.assignee_id)
WHERE f.status_reason = 'Failed' AND p.status_reason = 'Success'
QUALIFY row_number() OVER (PARTITION BY f.task_id ORDER BY p.closed_date_time, p.task_id) = 1
