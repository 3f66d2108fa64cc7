-- The author when supplied, else the review manager, per request row.
SELECT
    pr_id,
    author_id,
    CASE WHEN author_id IS NOT NULL AND author_id <> 'NS' THEN author_id ELSE review_manager_id END AS owner_id
FROM pull_requests
