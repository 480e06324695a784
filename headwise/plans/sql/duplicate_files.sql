-- Groups of landed files with the same name and byte-identical body.
SELECT file_name, min(file_id) AS first_file_id, count(*) AS copies, max(landed_at) AS last_landed_at
FROM article_files
GROUP BY file_name, body
HAVING count(*) >= 2
