-- Authors without a directory account that matches case-insensitively.
SELECT p.author_id, count(DISTINCT p.pr_id) AS requests
FROM pull_requests p
WHERE p.author_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM workers w WHERE upper(w.account) = upper(p.author_id))
GROUP BY p.author_id
