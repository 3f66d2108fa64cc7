-- Per support group: distinct finished and rejected requests and the rejected share.
SELECT author_support_group AS support_group,
    count(DISTINCT CASE WHEN status = 'Finished' THEN pr_id END) AS finished,
    count(DISTINCT CASE WHEN status = 'Rejection' THEN pr_id END) AS rejected,
    CAST(count(DISTINCT CASE WHEN status = 'Rejection' THEN pr_id END) AS DOUBLE)
        / (count(DISTINCT CASE WHEN status = 'Finished' THEN pr_id END) + count(DISTINCT CASE WHEN status = 'Rejection' THEN pr_id END)) AS rejection_rate
FROM pull_requests
WHERE status IN ('Finished', 'Rejection')
GROUP BY author_support_group
