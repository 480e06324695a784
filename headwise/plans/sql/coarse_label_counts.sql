-- Distribution of (coarse, fine) over the latest committed results that succeeded.
WITH commits AS (SELECT DISTINCT * FROM label_log),
latest AS (
    SELECT *,
           count(DISTINCT run_id) OVER (PARTITION BY row_id) AS runs,
           row_number() OVER (PARTITION BY row_id ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
    FROM commits
)
SELECT coarse, fine, count(*) AS articles, count(*) / sum(count(*)) OVER () AS share
FROM latest WHERE rn = 1 AND status = 'ok'
GROUP BY coarse, fine
