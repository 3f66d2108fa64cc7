-- Per request: do some single backout steps have long notes or an attachment.
SELECT r.pr_id,
    CASE WHEN EXISTS (
        SELECT 1 FROM work_documents d
        WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Backout Steps'
          AND (length(d.notes) > 20 OR ((d.attachment_1 IS NOT NULL AND d.attachment_1 <> 'NS') OR (d.attachment_2 IS NOT NULL AND d.attachment_2 <> 'NS') OR (d.attachment_3 IS NOT NULL AND d.attachment_3 <> 'NS')))
    ) THEN 'PRESENT' ELSE 'MISSING' END AS backout_steps
FROM (SELECT DISTINCT pr_id FROM pull_requests) r
