-- Distinct request windows that are missing a time or end before they start.
SELECT * FROM (
    SELECT DISTINCT pr_id, scheduled_start_date_time, scheduled_end_date_time,
        CASE WHEN scheduled_start_date_time IS NULL OR scheduled_end_date_time IS NULL THEN 'missing'
             WHEN scheduled_end_date_time < scheduled_start_date_time THEN 'end_before_start' END AS problem
    FROM pull_requests
) w WHERE problem IS NOT NULL
