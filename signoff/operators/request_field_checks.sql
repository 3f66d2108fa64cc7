-- Required-field presence per request row.
SELECT
    pr_id,
    CASE WHEN length(description) > 10 THEN 'PRESENT' ELSE 'MISSING' END AS notes,
    CASE WHEN reason_for_review IS NOT NULL AND reason_for_review <> 'NS' THEN 'PRESENT' ELSE 'MISSING' END AS change_review,
    CASE WHEN repository_name IS NOT NULL AND repository_name <> 'NS' THEN 'PRESENT' ELSE 'MISSING' END AS repository,
    CASE WHEN environment IS NOT NULL AND environment <> 'NS' THEN 'PRESENT' ELSE 'MISSING' END AS location
FROM pull_requests
