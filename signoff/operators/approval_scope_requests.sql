-- Distinct in-scope request snapshots of the approval readiness audit.
SELECT DISTINCT
    pr_id, author_id, description, reason_for_review, repository_name,
    scheduled_start_date_time, scheduled_end_date_time, environment, impact,
    submit_date_time, author, author_support_group, author_support_organization,
    review_manager, review_manager_id, status, template_name, is_fork, awaiting_approval
FROM pull_requests
WHERE status = 'Finished'
  AND submit_date_time > TIMESTAMP '2024-01-01 00:00:00'
  AND is_fork = 0
  AND impact IN ('Medium', 'High')
  AND author_support_organization IN ('GitHub_XYZ', 'BS_GitHubWorkers', 'GitHubWorkers')
  AND author_support_group <> 'Clientops_ABC_'
  AND change_class = 'Normal'
  AND awaiting_approval = 'Yes'
