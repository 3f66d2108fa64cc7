-- Upper-cased accounts held by two or more directory records.
SELECT upper(account) AS account_upper, count(*) AS records, count(DISTINCT manager_worker_id) AS distinct_managers
FROM workers
WHERE account IS NOT NULL
GROUP BY upper(account)
HAVING count(*) >= 2
