-- Per run: rows written, distinct rows, articles, and rows written more than once.
WITH per_run AS (SELECT run_id, count(*) AS "rows", count(DISTINCT row_id) AS articles FROM label_log GROUP BY run_id),
distinct_rows AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM label_log) GROUP BY run_id)
SELECT p.run_id, p."rows", d.distinct_rows, p.articles, p."rows" - d.distinct_rows AS repeated
FROM per_run p JOIN distinct_rows d USING (run_id)
