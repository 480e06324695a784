-- Calls per model and outcome, with each outcome's share of the model's calls.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
)
SELECT model, status, count(*) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM calls
GROUP BY model, status
