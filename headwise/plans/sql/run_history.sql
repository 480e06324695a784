-- Per run and outcome: articles committed and the time span of the commits.
WITH commits AS (SELECT DISTINCT * FROM label_log)
SELECT run_id, status, count(DISTINCT row_id) AS articles, min(committed_at) AS first_commit, max(committed_at) AS last_commit FROM commits GROUP BY run_id, status
