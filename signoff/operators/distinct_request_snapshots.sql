-- Distinct request rows over all columns with the number of identical copies.
SELECT *, count(*) AS copies
FROM pull_requests
GROUP BY ALL
