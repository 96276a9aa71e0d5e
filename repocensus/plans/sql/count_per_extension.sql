SELECT extension, count(*) AS file_count FROM entries WHERE extension IS NOT NULL GROUP BY extension
