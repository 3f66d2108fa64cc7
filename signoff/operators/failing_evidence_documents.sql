-- Evidence documents that fail their check on their own, with the reason.
WITH d AS (
    SELECT DISTINCT doc_id, pr_id, work_info_type, notes,
        coalesce(attachment_1 <> 'NS', false) OR coalesce(attachment_2 <> 'NS', false) OR coalesce(attachment_3 <> 'NS', false) AS att
    FROM work_documents
    WHERE work_info_type IN ('Work Instruction', 'Backout Steps', 'Client Approval', 'Proof of Completion')
), r AS (
    SELECT doc_id, pr_id, work_info_type,
        CASE
            WHEN work_info_type IN ('Work Instruction', 'Backout Steps') AND NOT att AND notes IS NULL THEN 'no_notes'
            WHEN work_info_type IN ('Work Instruction', 'Backout Steps') AND NOT att AND length(notes) <= 20 THEN 'notes_too_short'
            WHEN work_info_type = 'Client Approval' AND NOT coalesce(starts_with(notes, 'Approved by Client Reviewer'), false) THEN 'no_approval_wording'
            WHEN work_info_type = 'Proof of Completion' AND NOT att AND notes IS NULL THEN 'no_notes'
            WHEN work_info_type = 'Proof of Completion' AND NOT att
                 AND notes = 'Example Default Language When Creating Proof of Completion' THEN 'placeholder'
        END AS reason
    FROM d
)
SELECT DISTINCT * FROM r WHERE reason IS NOT NULL
