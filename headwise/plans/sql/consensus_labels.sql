-- The coarse label most runs gave each article, a tie going to the latest vote.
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
votes AS (
    SELECT row_id, coarse, count(*) AS votes, max(struct_pack(c := committed_at, r := run_id)) AS latest,
           arg_max(struct_pack(fine := fine, reason := reason, multi := multi), struct_pack(c := committed_at, r := run_id)) AS labels
    FROM valid WHERE status = 'ok' GROUP BY row_id, coarse
),
ranked AS (
    SELECT *, sum(votes) OVER (PARTITION BY row_id) AS runs,
           row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, latest DESC) AS rn
    FROM votes
)
SELECT row_id, coarse, labels.fine AS fine, labels.reason AS reason, labels.multi AS multi, votes,
       runs::BIGINT AS runs, votes / runs AS agreement
FROM ranked WHERE rn = 1
