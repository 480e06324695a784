-- Per landed file, its output columns: the header names in order, then each absent label column.
WITH headers AS (
    SELECT file_id,
           string_split(regexp_replace(regexp_replace(split_part(body, chr(10), 1), '^\x{FEFF}', ''), '\r$', ''), ',') AS names
    FROM article_files
),
widened AS (
    SELECT file_id,
           list_concat(names, list_filter(['粗颗粒分类', '细颗粒分类', '原因', '多分类'],
                                          lambda label: NOT list_contains(names, label))) AS out_names
    FROM headers
)
SELECT file_id,
       CAST(unnest(generate_series(1, len(out_names))) AS INTEGER) AS col_no,
       unnest(out_names) AS "column"
FROM widened
