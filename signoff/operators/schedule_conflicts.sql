-- Every pair of planned windows in one place is compared.
WITH planned AS (
  SELECT pr_id, repository_name, environment, scheduled_start_date_time AS s, scheduled_end_date_time AS e
  FROM (SELECT * FROM request_extracts QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY extract_date_time DESC, extract_id DESC) = 1)
  WHERE coalesce(status, '') NOT IN ('Rejection', 'Cancelled') AND repository_name <> 'NS' AND environment <> 'NS'
    AND scheduled_start_date_time < scheduled_end_date_time
)
SELECT a.pr_id, a.repository_name, a.environment, a.s, a.e, count(*) AS conflicts
FROM planned a JOIN planned b USING (repository_name, environment)
WHERE a.pr_id <> b.pr_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL
