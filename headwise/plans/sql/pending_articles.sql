-- Complete articles with no committed result for the message they would send now.
WITH requests AS (
    SELECT row_id,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS request_md5
    FROM articles
    WHERE title IS NOT NULL AND title <> ''
      AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND content IS NOT NULL AND content <> ''
      AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT r.row_id,
       CASE WHEN EXISTS (SELECT 1 FROM label_log l WHERE l.row_id = r.row_id) THEN 'changed' ELSE 'never' END AS reason
FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM label_log l WHERE l.row_id = r.row_id AND l.request_md5 = r.request_md5)
