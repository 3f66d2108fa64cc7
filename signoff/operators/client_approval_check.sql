-- Per request and impact: recorded client approval, else waived for medium impact.
SELECT r.pr_id, r.impact,
    CASE WHEN EXISTS (
        SELECT 1 FROM work_documents d
        WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Client Approval'
          AND starts_with(d.notes, 'Approved by Client Reviewer')
    ) THEN 'PRESENT'
    WHEN r.impact = 'Medium' THEN 'NOT REQUIRED'
    ELSE 'MISSING' END AS client_approval
FROM (SELECT DISTINCT pr_id, impact FROM pull_requests) r
