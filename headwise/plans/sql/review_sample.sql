-- Per coarse label, the 100 labelled articles with the smallest MD5 of their id.
WITH requests AS (
    SELECT row_id,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS request_md5
    FROM articles
    WHERE title IS NOT NULL AND title <> ''
      AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND content IS NOT NULL AND content <> ''
      AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
valid AS (
    SELECT DISTINCT row_id, run_id, committed_at, status, coarse, fine, reason, multi
    FROM label_log l SEMI JOIN requests r ON l.row_id = r.row_id AND l.request_md5 = r.request_md5
),
current_labels AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC) AS rn FROM valid)
    WHERE rn = 1 AND status = 'ok'
),
drawn AS (
    SELECT *, count(*) OVER (PARTITION BY coarse) AS labelled,
           row_number() OVER (PARTITION BY coarse ORDER BY md5(row_id::VARCHAR)) AS place
    FROM current_labels
)
SELECT a.row_id, a.title, a.link, a.content, d.coarse, d.fine, d.reason, d.multi, d.labelled
FROM drawn d JOIN articles a ON a.row_id = d.row_id
WHERE place <= 100
