-- How often each true NULL, empty text and reader null token occurs per article text column.
WITH cells AS (
    SELECT 'title' AS "column", title AS v FROM articles
    UNION ALL SELECT 'link', link FROM articles
    UNION ALL SELECT 'content', content FROM articles
)
SELECT "column", CASE WHEN v IS NULL THEN 'NULL_VALUE' ELSE v END AS token, count(*) AS "rows"
FROM cells
WHERE v IS NULL OR v = ''
   OR v IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY 1, 2
