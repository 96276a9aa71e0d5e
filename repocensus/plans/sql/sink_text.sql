SELECT extension || ': ' || count(*) AS line FROM entries WHERE extension IS NOT NULL GROUP BY extension
