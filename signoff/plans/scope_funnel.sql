-- Requests and rows left after each successive scope condition of both reports.
WITH levels AS (
    SELECT pr_id,
        CASE WHEN NOT coalesce(status = 'Finished', false) THEN 0
             WHEN NOT coalesce(submit_date_time > TIMESTAMP '2024-01-01 00:00:00', false) THEN 1
             WHEN NOT coalesce(is_fork = 0, false) THEN 2
             WHEN NOT coalesce(impact IN ('Medium', 'High'), false) THEN 3
             WHEN NOT coalesce(author_support_organization IN ('GitHub_XYZ', 'BS_GitHubWorkers', 'GitHubWorkers'), false) THEN 4
             WHEN NOT coalesce(author_support_group <> 'Clientops_ABC_', false) THEN 5
             WHEN NOT coalesce(change_class = 'Normal', false) THEN 6
             WHEN NOT coalesce(awaiting_approval = 'Yes', false) THEN 7
             WHEN NOT EXISTS (SELECT 1 FROM related_tickets t WHERE t.pr_id = p.pr_id
                              AND t.request_type = 'Software Component' AND t.relationship_type = 'Direct') THEN 8
             ELSE 9 END AS approval,
        CASE WHEN NOT coalesce(status = 'Rejection', false) THEN 0
             WHEN NOT coalesce(author_support_organization IN ('GitHub_XYZ', 'BS_GitHubWorkers', 'GitHubWorkers', 'ClientWorkers', 'CommunityWorkers'), false) THEN 1
             WHEN NOT coalesce(author_support_group NOT IN ('Total_Automation', 'Clientops_ABC_DEU'), false) THEN 2
             WHEN NOT coalesce(author_id NOT IN ('aa000001', 'bb000002', 'cc000003'), false) THEN 3
             WHEN NOT coalesce(submit_date_time > TIMESTAMP '2025-01-01 00:00:00', false) THEN 4
             ELSE 5 END AS rejection
    FROM pull_requests p
), steps(report, step, condition) AS (
    VALUES ('approval', 0, 'all'), ('approval', 1, 'status'), ('approval', 2, 'submit_date_time'),
           ('approval', 3, 'is_fork'), ('approval', 4, 'impact'), ('approval', 5, 'author_support_organization'),
           ('approval', 6, 'author_support_group'), ('approval', 7, 'change_class'), ('approval', 8, 'awaiting_approval'),
           ('approval', 9, 'related_tickets'),
           ('rejection', 0, 'all'), ('rejection', 1, 'status'), ('rejection', 2, 'author_support_organization'),
           ('rejection', 3, 'author_support_group'), ('rejection', 4, 'author_id'), ('rejection', 5, 'submit_date_time')
)
SELECT s.report, CAST(s.step AS INT) AS step, s.condition,
    CASE WHEN s.report = 'approval' THEN (SELECT count(DISTINCT pr_id) FROM levels l WHERE l.approval >= s.step)
         ELSE (SELECT count(DISTINCT pr_id) FROM levels l WHERE l.rejection >= s.step) END AS requests,
    CASE WHEN s.report = 'approval' THEN (SELECT count(*) FROM levels l WHERE l.approval >= s.step)
         ELSE (SELECT count(*) FROM levels l WHERE l.rejection >= s.step) END AS rows
FROM steps s
