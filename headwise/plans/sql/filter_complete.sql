-- Articles whose title and content are both present (not NULL, not empty, not a reader null token).
SELECT row_id, title, link, content
FROM articles
WHERE title IS NOT NULL AND title <> ''
  AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND content IS NOT NULL AND content <> ''
  AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
