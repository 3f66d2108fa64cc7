-- Newest document entries per request and work-info type, ties and copies kept.
SELECT d.*
FROM work_documents d
WHERE d.work_info_type IS NOT NULL
  AND d.submit_date_time = (
      SELECT max(d2.submit_date_time) FROM work_documents d2
      WHERE d2.pr_id = d.pr_id AND d2.work_info_type = d.work_info_type)
