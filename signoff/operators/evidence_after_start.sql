-- Evidence whose first qualifying document came after the change's scheduled start.
WITH d AS (
    SELECT pr_id, submit_date_time,
        coalesce(attachment_1 <> 'NS', false) OR coalesce(attachment_2 <> 'NS', false) OR coalesce(attachment_3 <> 'NS', false) AS att,
        work_info_type AS k, notes
    FROM work_documents
), q AS (
    SELECT pr_id, submit_date_time,
        coalesce(k = 'Work Instruction' AND (length(notes) > 20 OR att), false) AS wi,
        coalesce(k = 'Backout Steps' AND (length(notes) > 20 OR att), false) AS bs,
        coalesce(k = 'Client Approval' AND starts_with(notes, 'Approved by Client Reviewer'), false) AS ca,
        coalesce(k = 'Proof of Completion'
            AND ((notes IS NOT NULL AND notes <> 'Example Default Language When Creating Proof of Completion') OR att), false) AS pc
    FROM d
),
first AS (
SELECT pr_id,
    min(CASE WHEN wi THEN submit_date_time END) AS work_instruction_at,
    min(CASE WHEN bs THEN submit_date_time END) AS backout_steps_at,
    min(CASE WHEN ca THEN submit_date_time END) AS client_approval_at,
    min(CASE WHEN pc THEN submit_date_time END) AS proof_of_completion_at
FROM q
GROUP BY pr_id
HAVING bool_or(wi OR bs OR ca OR pc)
),
long AS (
    SELECT pr_id, 'work_instruction' AS evidence, work_instruction_at AS first_qualified_at FROM first
    UNION ALL SELECT pr_id, 'backout_steps', backout_steps_at FROM first
    UNION ALL SELECT pr_id, 'client_approval', client_approval_at FROM first
    UNION ALL SELECT pr_id, 'proof_of_completion', proof_of_completion_at FROM first
), starts AS (
    SELECT DISTINCT pr_id, scheduled_start_date_time FROM pull_requests WHERE scheduled_start_date_time IS NOT NULL
)
SELECT s.pr_id, s.scheduled_start_date_time, l.evidence, l.first_qualified_at,
    (epoch_us(l.first_qualified_at) - epoch_us(s.scheduled_start_date_time)) // 1000000 AS late_seconds
FROM starts s JOIN long l ON l.pr_id = s.pr_id
WHERE l.first_qualified_at > s.scheduled_start_date_time
