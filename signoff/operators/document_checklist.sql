-- Per request and impact: the four evidence statuses.
SELECT r.pr_id, r.impact,
    CASE WHEN EXISTS (SELECT 1 FROM work_documents d WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Work Instruction'
          AND (length(d.notes) > 20 OR ((d.attachment_1 IS NOT NULL AND d.attachment_1 <> 'NS') OR (d.attachment_2 IS NOT NULL AND d.attachment_2 <> 'NS') OR (d.attachment_3 IS NOT NULL AND d.attachment_3 <> 'NS')))) THEN 'PRESENT' ELSE 'MISSING' END AS work_instruction,
    CASE WHEN EXISTS (SELECT 1 FROM work_documents d WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Backout Steps'
          AND (length(d.notes) > 20 OR ((d.attachment_1 IS NOT NULL AND d.attachment_1 <> 'NS') OR (d.attachment_2 IS NOT NULL AND d.attachment_2 <> 'NS') OR (d.attachment_3 IS NOT NULL AND d.attachment_3 <> 'NS')))) THEN 'PRESENT' ELSE 'MISSING' END AS backout_steps,
    CASE WHEN EXISTS (SELECT 1 FROM work_documents d WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Client Approval'
          AND starts_with(d.notes, 'Approved by Client Reviewer')) THEN 'PRESENT'
         WHEN r.impact = 'Medium' THEN 'NOT REQUIRED' ELSE 'MISSING' END AS client_approval,
    CASE WHEN EXISTS (SELECT 1 FROM work_documents d WHERE d.pr_id = r.pr_id AND d.work_info_type = 'Proof of Completion'
          AND ((d.notes IS NOT NULL AND d.notes <> 'Example Default Language When Creating Proof of Completion') OR ((d.attachment_1 IS NOT NULL AND d.attachment_1 <> 'NS') OR (d.attachment_2 IS NOT NULL AND d.attachment_2 <> 'NS') OR (d.attachment_3 IS NOT NULL AND d.attachment_3 <> 'NS'))))
         THEN 'PRESENT' ELSE 'MISSING' END AS proof_of_completion
FROM (SELECT DISTINCT pr_id, impact FROM pull_requests) r
