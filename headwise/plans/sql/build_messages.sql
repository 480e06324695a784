-- System and user message of every complete article under the news clickbait task.
WITH task AS (SELECT system_prompt, user_template FROM label_tasks WHERE task_name = 'news_clickbait')
SELECT a.row_id,
       t.system_prompt AS system,
       list_reduce(list_transform(string_split(t.user_template, '{title}'),
                                      lambda piece: replace(piece, '{content}', a.content)),
                   lambda left_part, right_part: left_part || a.title || right_part) AS "user"
FROM articles a, task t
WHERE a.title IS NOT NULL AND a.title <> ''
  AND a.title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND a.content IS NOT NULL AND a.content <> ''
  AND a.content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
