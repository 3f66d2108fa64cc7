-- Requests whose review manager is their own author up to case: whether an exact spelling
-- matches, and whether any such snapshot is in the approval audit's scope.
WITH linked AS (
    SELECT DISTINCT pr_id FROM related_tickets
    WHERE request_type = 'Software Component' AND relationship_type = 'Direct'
)
SELECT p.pr_id, p.status, p.author_id, p.review_manager_id,
    CASE WHEN p.author_id = p.review_manager_id THEN 'EXACT' ELSE 'CASE_ONLY' END AS "match",
    bool_or(COALESCE(
        p.status = 'Finished'
        AND p.submit_date_time > TIMESTAMP '2024-01-01 00:00:00'
        AND p.is_fork = 0
        AND p.impact IN ('Medium', 'High')
        AND p.author_support_organization IN ('GitHub_XYZ', 'BS_GitHubWorkers', 'GitHubWorkers')
        AND p.author_support_group <> 'Clientops_ABC_'
        AND p.change_class = 'Normal'
        AND p.awaiting_approval = 'Yes'
        AND l.pr_id IS NOT NULL, false)) AS in_approval_scope
FROM pull_requests p
LEFT JOIN linked l ON l.pr_id = p.pr_id
WHERE p.author_id <> 'NS' AND p.review_manager_id <> 'NS' AND upper(p.author_id) = upper(p.review_manager_id)
GROUP BY 1, 2, 3, 4, 5
