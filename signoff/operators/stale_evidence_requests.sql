WITH ordered AS (
  SELECT *, row_number() OVER w AS n, lag(s) OVER w AS old_s, lag(e) OVER w AS old_e
  FROM (SELECT DISTINCT pr_id, extract_id, extract_date_time, scheduled_start_date_time AS s, scheduled_end_date_time AS e FROM request_extracts)
  WINDOW w AS (PARTITION BY pr_id ORDER BY extract_date_time, extract_id)
), changed AS (
  SELECT * FROM ordered WHERE n > 1 AND (s IS DISTINCT FROM old_s OR e IS DISTINCT FROM old_e)
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY n DESC) = 1
), filed AS (
  SELECT pr_id, max(submit_date_time) AS newest FROM work_documents,
    LATERAL (SELECT coalesce(attachment_1 <> 'NS', false) OR coalesce(attachment_2 <> 'NS', false) OR coalesce(attachment_3 <> 'NS', false) AS attached)
  WHERE (work_info_type IN ('Work Instruction', 'Backout Steps') AND (attached OR length(notes) > 20))
    OR (work_info_type = 'Client Approval' AND starts_with(notes, 'Approved by Client Reviewer'))
    OR (work_info_type = 'Proof of Completion' AND (attached OR notes <> 'Example Default Language When Creating Proof of Completion'))
  GROUP BY pr_id
)
SELECT pr_id, extract_date_time, s, e, newest FROM changed JOIN filed USING (pr_id) WHERE newest < extract_date_time
