-- Articles whose latest committed labels were made for a message the article no longer sends.
WITH commits AS (SELECT DISTINCT * FROM label_log),
latest AS (
    SELECT *,
           count(DISTINCT run_id) OVER (PARTITION BY row_id) AS runs,
           row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
    FROM commits
)
, now AS (
    SELECT row_id,
           (title IS NULL OR title = '' OR title IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
           OR (content IS NULL OR content = '' OR content IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS now_missing,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS request_md5
    FROM articles
)
SELECT l.row_id, l.run_id, l.committed_at, n.now_missing
FROM latest l JOIN now n ON l.row_id = n.row_id
WHERE l.rn = 1 AND (n.now_missing OR l.request_md5 IS DISTINCT FROM n.request_md5)
