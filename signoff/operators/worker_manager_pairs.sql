-- Every directory record with its direct manager's account and name.
SELECT
    w.worker_id, w.account, w.manager_worker_id,
    m.account AS manager_account,
    m.first_name || ' ' || m.last_name AS manager_name
FROM workers w
LEFT JOIN workers m ON w.manager_worker_id = m.worker_id
