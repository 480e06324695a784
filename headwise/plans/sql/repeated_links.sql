-- Links on two or more article rows; missing links are not links.
SELECT link, count(*) AS "rows", count(DISTINCT content) AS distinct_contents, min(row_id) AS first_row_id
FROM articles
WHERE link IS NOT NULL AND link <> ''
  AND link NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY link
HAVING count(*) >= 2
