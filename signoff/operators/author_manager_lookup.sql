-- Directory records matching each request's author case-insensitively, with their manager's account.
SELECT p.pr_id, p.author_id, w.worker_id, w.manager_worker_id, m.account AS manager_account
FROM pull_requests p
LEFT JOIN workers w ON upper(p.author_id) = upper(w.account)
LEFT JOIN workers m ON w.manager_worker_id = m.worker_id
