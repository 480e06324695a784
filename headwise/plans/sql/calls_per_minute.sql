-- Calls started in each UTC minute, and how many of them failed.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
)
SELECT date_trunc('minute', requested_at) AS minute, count(*) AS calls,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM calls
GROUP BY 1
