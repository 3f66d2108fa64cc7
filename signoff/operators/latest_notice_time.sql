-- Time of each request's newest timed rejection notice.
SELECT pr_id, max(submit_date_time) AS latest_submit_date_time
FROM work_documents
WHERE document_type = 'Rejection Notice' AND submit_date_time IS NOT NULL
GROUP BY pr_id
