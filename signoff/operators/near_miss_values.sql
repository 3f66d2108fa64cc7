-- Values that equal an audit word only after trimming white space and lower-casing.
WITH vocab(table_name, column_name, canonical) AS (
    VALUES ('pull_requests', 'status', 'Finished'), ('pull_requests', 'status', 'Rejection'),
           ('pull_requests', 'impact', 'Medium'), ('pull_requests', 'impact', 'High'),
           ('pull_requests', 'change_class', 'Normal'), ('pull_requests', 'awaiting_approval', 'Yes'),
           ('pull_requests', 'author_support_organization', 'GitHub_XYZ'),
           ('pull_requests', 'author_support_organization', 'BS_GitHubWorkers'),
           ('pull_requests', 'author_support_organization', 'GitHubWorkers'),
           ('pull_requests', 'author_support_organization', 'ClientWorkers'),
           ('pull_requests', 'author_support_organization', 'CommunityWorkers'),
           ('related_tickets', 'request_type', 'Software Component'),
           ('related_tickets', 'relationship_type', 'Direct'),
           ('work_documents', 'work_info_type', 'Work Instruction'), ('work_documents', 'work_info_type', 'Backout Steps'),
           ('work_documents', 'work_info_type', 'Client Approval'), ('work_documents', 'work_info_type', 'Proof of Completion'),
           ('work_documents', 'document_type', 'Rejection Notice'),
           ('work_tasks', 'status', 'Closed'), ('work_tasks', 'status_reason', 'Success')
), vals AS (
    SELECT 'pull_requests' AS table_name, 'status' AS column_name, status AS value FROM pull_requests
    UNION ALL SELECT 'pull_requests', 'impact', impact FROM pull_requests
    UNION ALL SELECT 'pull_requests', 'change_class', change_class FROM pull_requests
    UNION ALL SELECT 'pull_requests', 'awaiting_approval', awaiting_approval FROM pull_requests
    UNION ALL SELECT 'pull_requests', 'author_support_organization', author_support_organization FROM pull_requests
    UNION ALL SELECT 'related_tickets', 'request_type', request_type FROM related_tickets
    UNION ALL SELECT 'related_tickets', 'relationship_type', relationship_type FROM related_tickets
    UNION ALL SELECT 'work_documents', 'work_info_type', work_info_type FROM work_documents
    UNION ALL SELECT 'work_documents', 'document_type', document_type FROM work_documents
    UNION ALL SELECT 'work_tasks', 'status', status FROM work_tasks
    UNION ALL SELECT 'work_tasks', 'status_reason', status_reason FROM work_tasks
), counted AS (
    SELECT table_name, column_name, value, count(*) AS rows FROM vals WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.table_name, c.column_name, c.value, v.canonical, c.rows
FROM counted c
JOIN vocab v ON v.table_name = c.table_name AND v.column_name = c.column_name
 AND lower(regexp_replace(c.value, '^\s+|\s+$', '', 'g')) = lower(v.canonical)
WHERE NOT EXISTS (
    SELECT 1 FROM vocab w WHERE w.table_name = c.table_name AND w.column_name = c.column_name AND w.canonical = c.value)
