-- Distinct documents dated strictly before their request's earliest submission.
WITH s AS (
    SELECT pr_id, min(submit_date_time) AS request_submitted
    FROM pull_requests WHERE submit_date_time IS NOT NULL GROUP BY pr_id
)
SELECT DISTINCT d.doc_id, d.pr_id, d.submit_date_time AS document_submitted, s.request_submitted,
    (epoch_us(s.request_submitted) - epoch_us(d.submit_date_time)) // 1000000 AS lead_seconds
FROM work_documents d JOIN s ON s.pr_id = d.pr_id
WHERE d.submit_date_time < s.request_submitted
