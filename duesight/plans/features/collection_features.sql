-- Calling history per account before 2026-09-01.
-- uses: distinct_calls
WITH attempts AS (
    SELECT account_id, count(*) AS made FROM (SELECT DISTINCT * FROM call_attempts WHERE event_at < '2026-09-01')
    GROUP BY account_id
)
SELECT account_id, count(load_seq) AS call_count, count(*) FILTER (call_status = 'ANSWERED') AS answered_call_count,
    coalesce(max(made), 0) AS attempt_count, answered_call_count / nullif(call_count, 0) AS contact_rate,
    max(event_at_utc) AS last_call_at, (DATE '2026-09-01' - last_call_at::DATE)::INT AS days_since_last_call
FROM accounts LEFT JOIN attempts USING (account_id)
LEFT JOIN (SELECT * FROM distinct_calls WHERE event_at_utc < '2026-09-01') USING (account_id)
GROUP BY account_id
