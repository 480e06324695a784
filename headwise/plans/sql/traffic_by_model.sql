-- Per model: calls, articles asked about, characters of the current user messages sent, characters received.
WITH per_call AS (
    SELECT DISTINCT model, call_id, row_id, coalesce(length(content), 0) AS received FROM replies
),
sent AS (
    SELECT row_id,
           CASE WHEN title IS NOT NULL AND title <> ''
                 AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                 AND content IS NOT NULL AND content <> ''
                 AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN length('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) END AS sent
    FROM articles
)
SELECT p.model, count(*) AS calls, count(DISTINCT p.row_id) AS articles,
       coalesce(sum(s.sent), 0) AS sent_chars, sum(p.received) AS received_chars
FROM per_call p LEFT JOIN sent s ON p.row_id = s.row_id
GROUP BY p.model
