WITH moments AS (
  SELECT * FROM (SELECT DISTINCT * FROM request_extracts)
  QUALIFY status = 'Finished' AND awaiting_approval = 'No' AND lag(awaiting_approval) OVER (PARTITION BY pr_id ORDER BY extract_date_time, extract_id) = 'Yes'
),
filed AS (
  SELECT pr_id, submit_date_time AS at,
    CASE WHEN work_info_type IN ('Work Instruction', 'Backout Steps') AND (attached OR length(notes) > 20) THEN work_info_type
      WHEN work_info_type = 'Client Approval' AND starts_with(notes, 'Approved by Client Reviewer') THEN work_info_type
      WHEN work_info_type = 'Proof of Completion' AND (attached OR notes <> 'Example Default Language When Creating Proof of Completion') THEN work_info_type
    END AS passes
  FROM work_documents, LATERAL (SELECT 'NS' <> ANY (SELECT unnest([attachment_1, attachment_2, attachment_3])) IS TRUE AS attached)
), checked AS (
  SELECT m.*,
    EXISTS (FROM filed f WHERE f.pr_id = m.pr_id AND passes = 'Work Instruction' AND f.at <= extract_date_time) AS wi,
    EXISTS (FROM filed f WHERE f.pr_id = m.pr_id AND passes = 'Backout Steps' AND f.at <= extract_date_time) AS bs,
    EXISTS (FROM filed f WHERE f.pr_id = m.pr_id AND passes = 'Client Approval' AND f.at <= extract_date_time) AS ca,
    EXISTS (FROM filed f WHERE f.pr_id = m.pr_id AND passes = 'Proof of Completion' AND f.at <= extract_date_time) AS pc,
    EXISTS (FROM work_tasks t WHERE t.parent_id = m.pr_id AND t.status = 'Closed' AND status_reason = 'Success' AND task_name LIKE '%Team Review' AND assignee_id <> author_id AND closed_date_time <= extract_date_time) AS tr,
    EXISTS (FROM work_tasks t WHERE t.parent_id = m.pr_id AND t.status = 'Closed' AND status_reason = 'Success' AND task_name = 'Senior Team Review' AND assignee_id <> author_id AND closed_date_time <= extract_date_time) AS sr,
    EXISTS (FROM work_tasks t WHERE t.parent_id = m.pr_id AND t.status = 'Closed' AND task_name LIKE '%co-driver' AND assignee_id <> author_id AND closed_date_time <= extract_date_time) AS cd
  FROM moments m
), named AS (
  SELECT extract_id, pr_id, extract_date_time, if(wi, 'PRESENT', 'MISSING') AS a, if(bs, 'PRESENT', 'MISSING') AS b, if(ca, 'PRESENT', if(impact = 'Medium', 'NOT REQUIRED', 'MISSING')) AS c,
    if(pc, 'PRESENT', 'MISSING') AS d, if(tr, 'PRESENT', 'MISSING') AS e, if(sr, 'PRESENT', 'MISSING') AS f,
    if(cd, 'PRESENT', if(impact = 'Medium', 'NOT REQUIRED', 'MISSING')) AS g
  FROM checked
)
SELECT *, len(list_filter([a, b, c, d, e, f, g], lambda x: x = 'MISSING'))::INT AS missing FROM named
