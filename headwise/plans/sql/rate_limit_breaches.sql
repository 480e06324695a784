-- Minutes in which a model received more calls than the clickbait task's budget allows.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
),
budget AS (SELECT 60 * rate_per_second AS per_minute FROM label_tasks WHERE task_name = 'news_clickbait'),
counts AS (SELECT model, date_trunc('minute', requested_at) AS minute, count(*) AS calls FROM calls GROUP BY 1, 2)
SELECT c.model, c.minute, c.calls, CAST(ceil(c.calls - b.per_minute) AS BIGINT) AS excess
FROM counts c, budget b
WHERE c.calls > b.per_minute
