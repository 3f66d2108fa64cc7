-- Accounts spelled more than one way across directory, authors, assignees and submitters.
WITH v AS (
    SELECT account AS v FROM workers WHERE account IS NOT NULL
    UNION SELECT author_id FROM pull_requests WHERE author_id IS NOT NULL
    UNION SELECT assignee_id FROM work_tasks WHERE assignee_id IS NOT NULL
    UNION SELECT submitter FROM work_documents WHERE submitter IS NOT NULL
)
SELECT upper(v) AS account_upper, count(*) AS spellings, list_sort(list(v)) AS spelling_list
FROM v GROUP BY upper(v) HAVING count(*) >= 2
