-- Every article row with the latest valid committed labels upserted and their status.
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
    SELECT DISTINCT l.* FROM label_log l JOIN requests r ON l.row_id = r.row_id AND l.request_md5 = r.request_md5
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
        FROM valid) WHERE rn = 1
)
SELECT a.row_id,
       CASE WHEN b.row_id IS NULL THEN a.coarse ELSE b.coarse END AS coarse,
       CASE WHEN b.row_id IS NULL THEN a.fine ELSE b.fine END AS fine,
       CASE WHEN b.row_id IS NULL THEN a.reason ELSE b.reason END AS reason,
       CASE WHEN b.row_id IS NULL THEN a.multi ELSE b.multi END AS multi,
       b.status
FROM articles a LEFT JOIN best b ON a.row_id = b.row_id
