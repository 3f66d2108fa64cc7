-- Client approvals that match the approval phrase only after folding case and white space.
SELECT DISTINCT doc_id, pr_id, notes
FROM work_documents
WHERE work_info_type = 'Client Approval'
  AND notes IS NOT NULL
  AND NOT starts_with(notes, 'Approved by Client Reviewer')
  AND starts_with(lower(regexp_replace(regexp_replace(notes, '^\s+', ''), '\s+', ' ', 'g')), 'approved by client reviewer')
