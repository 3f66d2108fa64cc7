-- Planned window rendered as month/day/year 12-hour text.
SELECT
    pr_id,
    strftime(scheduled_start_date_time, '%m/%d/%Y %I:%M:%S %p') AS scheduled_start_date,
    strftime(scheduled_end_date_time, '%m/%d/%Y %I:%M:%S %p') AS scheduled_end_date
FROM pull_requests
