WITH signed AS (
  SELECT upper(assignee_id) AS who, upper(author_id) AS whose, count(DISTINCT task_id) AS n
  FROM work_tasks JOIN pull_requests ON pr_id = parent_id
  WHERE work_tasks.status = 'Closed' AND status_reason = 'Success' AND (task_name LIKE '%Team Review' OR task_name LIKE '%co-driver')
    AND upper(assignee_id) <> 'NS' AND upper(author_id) <> 'NS'
  GROUP BY ALL
)
SELECT a.who, a.whose, a.n, b.n FROM signed a JOIN signed b ON a.who = b.whose AND a.whose = b.who WHERE a.who < a.whose
