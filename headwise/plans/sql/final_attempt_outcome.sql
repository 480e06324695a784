-- Per called article: attempts made and the outcome of the last one.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
),
ranked AS (
    SELECT row_id, call_id, model, status,
           count(*) OVER (PARTITION BY row_id) AS attempts,
           row_number() OVER (PARTITION BY row_id ORDER BY attempt DESC, call_id DESC) AS rn
    FROM calls
)
SELECT row_id, attempts, call_id AS last_call_id, model, status FROM ranked WHERE rn = 1
