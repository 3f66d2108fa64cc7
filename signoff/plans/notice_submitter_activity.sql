-- Per rejection notice submitter: volume, requests, acceptance and time span.
SELECT submitter, count(*) AS notices, count(DISTINCT pr_id) AS requests,
    coalesce(submitter IN ('aa010101', 'bb020202', 'cc030303', 'dd040404', 'ee050505', 'ff060606', 'gg070707', 'hh080808', 'ii090909'), false) AS allowed,
    min(submit_date_time) AS first_at, max(submit_date_time) AS last_at
FROM work_documents WHERE document_type = 'Rejection Notice'
GROUP BY submitter
