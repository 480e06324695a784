-- Running counts of call outcomes per model, once the whole call log has streamed in.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
)
SELECT model, status, count(*) AS calls FROM calls GROUP BY model, status
