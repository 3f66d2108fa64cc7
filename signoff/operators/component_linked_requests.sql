-- Known requests with direct software-component links, counted per request.
SELECT t.pr_id, count(*) AS qualifying_links
FROM related_tickets t
WHERE t.request_type = 'Software Component'
  AND t.relationship_type = 'Direct'
  AND t.pr_id IN (SELECT pr_id FROM pull_requests)
GROUP BY t.pr_id
