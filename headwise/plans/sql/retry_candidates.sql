-- Articles whose latest committed result is a failure, with the number of runs that failed on them.
WITH commits AS (SELECT DISTINCT * FROM label_log),
latest AS (
    SELECT *,
           count(DISTINCT run_id) OVER (PARTITION BY row_id) AS runs,
           row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
    FROM commits
),
failures AS (
    SELECT row_id, count(DISTINCT run_id) AS failures
    FROM commits WHERE status IN ('call_error', 'empty_response', 'parse_error') GROUP BY row_id
)
SELECT l.row_id, l.status, l.run_id, coalesce(f.failures, 0) AS failures
FROM latest l LEFT JOIN failures f USING (row_id)
WHERE l.rn = 1 AND l.status IN ('call_error', 'empty_response', 'parse_error')
