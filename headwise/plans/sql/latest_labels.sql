-- The latest committed labels of every article in the store.
WITH commits AS (SELECT DISTINCT * FROM label_log),
latest AS (
    SELECT *,
           count(DISTINCT run_id) OVER (PARTITION BY row_id) AS runs,
           row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
    FROM commits
)
SELECT row_id, run_id, model, status, request_md5, coarse, fine, reason, multi, runs FROM latest WHERE rn = 1
