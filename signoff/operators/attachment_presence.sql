-- Per distinct document: whether any attachment slot holds a file, and how many do.
SELECT DISTINCT doc_id, pr_id,
    coalesce(attachment_1 <> 'NS', false) OR coalesce(attachment_2 <> 'NS', false) OR coalesce(attachment_3 <> 'NS', false) AS has_attachment,
    CAST(coalesce(attachment_1 <> 'NS', false) AS INT) + CAST(coalesce(attachment_2 <> 'NS', false) AS INT)
        + CAST(coalesce(attachment_3 <> 'NS', false) AS INT) AS filled_slots
FROM work_documents
