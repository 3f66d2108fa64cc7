-- The loaded document table holds exactly the source rows, copies included.
SELECT * FROM work_documents
