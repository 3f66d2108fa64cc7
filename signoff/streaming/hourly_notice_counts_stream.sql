-- Rejection notices and distinct requests per clock hour of submission, over every row.
SELECT date_trunc('hour', submit_date_time) AS hour_start, count(*) AS notices, count(DISTINCT pr_id) AS requests
FROM work_documents
WHERE document_type = 'Rejection Notice' AND submit_date_time IS NOT NULL
GROUP BY 1
