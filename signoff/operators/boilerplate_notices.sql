SELECT text, count(DISTINCT doc_id), count(DISTINCT pr_id), count(DISTINCT upper(submitter)), min(submit_date_time), max(submit_date_time)
FROM (SELECT *, trim(regexp_replace(lower(notice), '[ \t\r\n]+', ' ', 'g'), ' ') AS text FROM work_documents WHERE document_type = 'Rejection Notice')
WHERE text <> '' GROUP BY text HAVING count(DISTINCT doc_id) > 1
