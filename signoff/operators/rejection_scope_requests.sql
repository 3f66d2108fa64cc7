-- Rejected request rows in scope of the rejection report, repeats kept.
SELECT *
FROM pull_requests
WHERE status = 'Rejection'
  AND author_support_organization IN ('GitHub_XYZ', 'BS_GitHubWorkers', 'GitHubWorkers', 'ClientWorkers', 'CommunityWorkers')
  AND author_support_group NOT IN ('Total_Automation', 'Clientops_ABC_DEU')
  AND author_id NOT IN ('aa000001', 'bb000002', 'cc000003')
  AND submit_date_time > TIMESTAMP '2025-01-01 00:00:00'
