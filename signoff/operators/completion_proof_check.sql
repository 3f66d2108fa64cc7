-- Per request: proof of completion that is not the template placeholder, or attached.
SELECT r.pr_id,
    CASE WHEN EXISTS (
        SELECT 1 FROM work_documents d
        WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Proof of Completion'
          AND ((d.notes IS NOT NULL AND d.notes <> 'Example Default Language When Creating Proof of Completion') OR ((d.attachment_1 IS NOT NULL AND d.attachment_1 <> 'NS') OR (d.attachment_2 IS NOT NULL AND d.attachment_2 <> 'NS') OR (d.attachment_3 IS NOT NULL AND d.attachment_3 <> 'NS')))
    ) THEN 'PRESENT' ELSE 'MISSING' END AS proof_of_completion
FROM (SELECT DISTINCT pr_id FROM pull_requests) r
