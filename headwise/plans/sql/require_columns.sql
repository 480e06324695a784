-- Per landed file: whether its header holds title, link and content, and the first one missing.
WITH headers AS (
    SELECT file_id,
           string_split(regexp_replace(regexp_replace(split_part(body, chr(10), 1), '^\x{FEFF}', ''), '\r$', ''), ',') AS names
    FROM article_files
),
checked AS (
    SELECT file_id,
           CASE WHEN NOT list_contains(names, 'title') THEN 'title'
                WHEN NOT list_contains(names, 'link') THEN 'link'
                WHEN NOT list_contains(names, 'content') THEN 'content' END AS missing
    FROM headers
)
SELECT file_id, missing IS NULL AS valid, missing FROM checked
