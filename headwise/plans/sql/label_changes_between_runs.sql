-- Consecutive commits of an article whose four labels differ in at least one field.
WITH commits AS (SELECT DISTINCT * FROM label_log),
ordered AS (
    SELECT row_id, run_id, coarse, fine, reason, multi,
           lag(run_id) OVER w AS prev_run, lag(coarse) OVER w AS prev_coarse, lag(fine) OVER w AS prev_fine,
           lag(reason) OVER w AS prev_reason, lag(multi) OVER w AS prev_multi
    FROM commits
    WINDOW w AS (PARTITION BY row_id ORDER BY committed_at, run_id, chunk)
),
diffs AS (
    SELECT *, CAST((coarse IS DISTINCT FROM prev_coarse)::INT + (fine IS DISTINCT FROM prev_fine)::INT
                 + (reason IS DISTINCT FROM prev_reason)::INT + (multi IS DISTINCT FROM prev_multi)::INT AS INTEGER) AS changed
    FROM ordered WHERE prev_run IS NOT NULL
)
SELECT row_id, prev_run AS from_run, run_id AS to_run, changed, prev_coarse AS coarse_from, coarse AS coarse_to
FROM diffs WHERE changed > 0
