-- Per source site: rows, rows lacking title or content, their share, and calls spent on repeated messages.
WITH flagged AS (
    SELECT source,
           (title IS NOT NULL AND title <> ''
            AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            AND content IS NOT NULL AND content <> ''
            AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS complete,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS h
    FROM articles
)
SELECT source, count(*) AS articles,
       count(*) FILTER (WHERE NOT complete) AS incomplete,
       count(*) FILTER (WHERE NOT complete) / count(*) AS incomplete_share,
       count(*) FILTER (WHERE complete) - count(DISTINCT h) FILTER (WHERE complete) AS repeat_calls
FROM flagged
GROUP BY source
