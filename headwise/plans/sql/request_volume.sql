-- Calls, message characters and hours under the clickbait task's budget, per source site.
WITH flagged AS (
    SELECT source,
           (title IS NOT NULL AND title <> ''
            AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            AND content IS NOT NULL AND content <> ''
            AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS complete,
           length('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS n
    FROM articles
),
rate AS (SELECT rate_per_second FROM label_tasks WHERE task_name = 'news_clickbait')
SELECT source, count(*) AS articles,
       count(*) FILTER (WHERE complete) AS calls,
       coalesce(sum(n) FILTER (WHERE complete), 0) AS chars,
       max(n) FILTER (WHERE complete) AS max_chars,
       count(*) FILTER (WHERE complete) / any_value(r.rate_per_second) / 3600.0 AS hours
FROM flagged, rate r
GROUP BY source
