-- Additive monthly figures by risk segment, loan type and state.
-- uses: golden_borrowers, golden_payments, eligible_portfolio, latest_touch_attribution, distinct_calls, priced_touches
WITH facts AS (
    SELECT account_id, month::TIMESTAMP AS happened_at, 1 AS eligible, outstanding_amount AS owed
    FROM eligible_portfolio
    UNION ALL BY NAME SELECT account_id, paid_at AS happened_at, amount, touched_at FROM latest_touch_attribution
    UNION ALL BY NAME SELECT account_id, event_at_utc AS happened_at, 1 AS called, call_status FROM distinct_calls
    UNION ALL BY NAME SELECT account_id, event_at AS happened_at, account_id AS attempted FROM call_attempts
    UNION ALL BY NAME SELECT account_id, created_at AS happened_at, account_id AS promised, status AS outcome
    FROM (SELECT DISTINCT * FROM promises_to_pay)
    UNION ALL BY NAME SELECT account_id, touched_at AS happened_at, price FROM priced_touches
)
SELECT date_trunc('month', happened_at)::DATE AS month, risk_segment, loan_type, state,
    count(eligible) AS eligible_accounts, coalesce(sum(owed), 0) AS eligible_outstanding,
    coalesce(sum(amount), 0) AS recovery,
    coalesce(sum(amount) FILTER (touched_at IS NOT NULL), 0) AS attributed_recovery,
    count(called) AS total_calls, count(*) FILTER (call_status = 'ANSWERED') AS answered_calls,
    count(DISTINCT attempted) AS attempted_accounts, count(DISTINCT promised) AS ptp_accounts,
    count(*) FILTER (outcome = 'KEPT') AS kept_ptps, count(*) FILTER (outcome = 'BROKEN') AS broken_ptps,
    coalesce(sum(price), 0) AS cost
FROM facts LEFT JOIN accounts USING (account_id) LEFT JOIN golden_borrowers USING (borrower_id)
WHERE date_trunc('month', happened_at)
    BETWEEN (SELECT date_trunc('month', min(event_at)) FROM golden_payments)
    AND (SELECT max(event_at) FROM golden_payments)
GROUP BY ALL
HAVING eligible_accounts + recovery + total_calls + attempted_accounts + ptp_accounts
    + kept_ptps + broken_ptps + cost > 0
