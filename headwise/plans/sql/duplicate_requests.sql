-- User messages that two or more complete articles would send.
WITH requests AS (
    SELECT row_id,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS message_md5
    FROM articles
    WHERE title IS NOT NULL AND title <> ''
      AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND content IS NOT NULL AND content <> ''
      AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
SELECT message_md5, count(*) AS articles, min(row_id) AS first_row_id, count(*) - 1 AS extra_calls
FROM requests
GROUP BY message_md5
HAVING count(*) >= 2
