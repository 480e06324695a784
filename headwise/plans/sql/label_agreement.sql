-- Per pair of models, over article messages both labelled successfully: agreement of their latest labels.
WITH ok AS (SELECT DISTINCT * FROM label_log WHERE status = 'ok'),
latest AS (
    SELECT row_id, request_md5, model, coarse, fine
    FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id, request_md5, model
                                     ORDER BY committed_at DESC, run_id DESC, chunk DESC) AS rn
        FROM ok)
    WHERE rn = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS articles,
       count(*) FILTER (WHERE a.coarse = b.coarse) AS coarse_agree,
       count(*) FILTER (WHERE a.fine = b.fine) AS fine_agree,
       count(*) FILTER (WHERE a.coarse = b.coarse AND a.fine = b.fine) / count(*) AS agree_share
FROM latest a JOIN latest b ON a.row_id = b.row_id AND a.request_md5 = b.request_md5 AND a.model < b.model
GROUP BY a.model, b.model
