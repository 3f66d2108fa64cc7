SELECT newest.*, snapshots
FROM (
  SELECT pr_id, extract_id, extract_date_time, * EXCLUDE (pr_id, extract_id, extract_date_time) FROM request_extracts
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY extract_date_time DESC, extract_id DESC) = 1
) newest JOIN (SELECT pr_id, count(DISTINCT extract_id) AS snapshots FROM request_extracts GROUP BY pr_id) USING (pr_id)
