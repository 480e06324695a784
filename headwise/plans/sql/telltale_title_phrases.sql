-- Per coarse label, the 20 phrases of 2 to 4 characters that mark its titles most.
WITH requests AS (
    SELECT row_id,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS request_md5
    FROM articles
    WHERE title IS NOT NULL AND title <> ''
      AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND content IS NOT NULL AND content <> ''
      AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
valid AS (
    SELECT DISTINCT row_id, run_id, committed_at, status, coarse, fine, reason, multi
    FROM label_log l SEMI JOIN requests r ON l.row_id = r.row_id AND l.request_md5 = r.request_md5
),
current_labels AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC) AS rn FROM valid)
    WHERE rn = 1 AND status = 'ok'
),
titles AS (SELECT DISTINCT a.title, l.coarse FROM articles a JOIN current_labels l ON a.row_id = l.row_id),
phrases AS (
    SELECT DISTINCT title, coarse, substr(title, pos, size) AS phrase
    FROM titles, unnest([2, 3, 4]) AS s(size), unnest(generate_series(1, length(title))) AS p(pos)
    WHERE pos + size - 1 <= length(title)
),
counts AS (
    SELECT coarse, phrase, count(*) AS a, sum(count(*)) OVER (PARTITION BY phrase) AS p FROM phrases GROUP BY coarse, phrase
),
scored AS (
    SELECT c.*, a * ln(a * (SELECT count(*) FROM titles) / (l * p)) AS score
    FROM counts c JOIN (SELECT coarse, count(*) AS l FROM titles GROUP BY coarse) t ON t.coarse = c.coarse
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coarse ORDER BY score DESC, phrase) AS place FROM scored WHERE score > 0
)
SELECT coarse, place::INT AS rank, phrase, a AS titles, (p - a)::BIGINT AS others, score FROM ranked WHERE place <= 20
