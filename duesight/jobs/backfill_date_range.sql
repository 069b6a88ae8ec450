-- Daily figures from all rows in the first quarter of 2026, and from rows received by 15 April elsewhere.
-- uses: calls_in_utc, ranked_payments
WITH builds(backfilled, cutoff) AS (
    VALUES (true, 'infinity'::TIMESTAMP), (false, TIMESTAMP '2026-04-15')
), events(backfilled, day, is_call, call_status, amount) AS (
    SELECT backfilled, event_at_utc::DATE, true, call_status, NULL
    FROM (SELECT DISTINCT * EXCLUDE (load_seq, ingestion_at) FROM calls_in_utc JOIN builds ON ingestion_at < cutoff)
    UNION ALL SELECT backfilled, event_at::DATE, false, NULL, amount
    FROM ranked_payments JOIN builds ON ingestion_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY backfilled, payment_id ORDER BY place) = 1 AND is_valid_recovery
)
SELECT day, count(*) FILTER (is_call) AS call_count, count(*) FILTER (call_status = 'ANSWERED') AS answered_calls,
    count(amount) AS valid_payments, coalesce(sum(amount), 0) AS recovery, backfilled
FROM events WHERE backfilled = (day BETWEEN '2026-01-01' AND '2026-03-31') GROUP BY day, backfilled
