WITH moments AS (
  SELECT * FROM (SELECT DISTINCT * FROM request_extracts)
  QUALIFY status = 'Finished' AND awaiting_approval = 'No' AND lag(awaiting_approval) OVER (PARTITION BY pr_id ORDER BY extract_date_time, extract_id) = 'Yes'
)
SELECT m.extract_id, m.pr_id, m.extract_date_time AS approved_at, t.task_id, t.closed_date_time, min(t.extract_date_time) AS recorded_at
FROM moments m JOIN task_extracts t ON t.parent_id = m.pr_id
WHERE t.status = 'Closed' AND t.assignee_id <> m.author_id AND t.closed_date_time <= m.extract_date_time
  AND ((t.status_reason = 'Success' AND t.task_name LIKE '%Team Review') OR t.task_name LIKE '%co-driver')
GROUP BY ALL HAVING recorded_at > approved_at
