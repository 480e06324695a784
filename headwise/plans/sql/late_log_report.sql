-- Per model: calls, calls logged over an hour after they began, and the longest delay in seconds.
WITH per_call AS (
    SELECT DISTINCT model, call_id, (epoch_us(logged_at) - epoch_us(requested_at)) / 1000000.0 AS delay_s
    FROM replies
)
SELECT model, count(*) AS calls, count(*) FILTER (WHERE delay_s > 3600) AS late_calls,
       max(delay_s) AS max_delay_seconds
FROM per_call
GROUP BY model
