-- The accounts open on 2026-05-01 and targeted since, with traits and outcome.
-- uses: account_status_intervals, golden_borrowers, distinct_calls, valid_recoveries
WITH listed AS (SELECT * FROM daily_targeting WHERE target_date >= '2026-05-01')
SELECT account_id,
    if(account_id IN (SELECT account_id FROM listed WHERE strategy = 'NEW'), 'TREATMENT', 'CONTROL') AS arm,
    dpd, risk_segment, loan_type, outstanding_amount, state,
    (SELECT count(*) FROM distinct_calls c
        WHERE c.account_id = a.account_id AND event_at_utc < '2026-05-01') AS prior_calls,
    (SELECT coalesce(sum(amount), 0) FROM valid_recoveries r
        WHERE r.account_id = a.account_id AND paid_at < '2026-05-01') AS prior_recovery,
    (SELECT coalesce(sum(amount), 0) FROM valid_recoveries r
        WHERE r.account_id = a.account_id AND paid_at >= '2026-05-01') AS post_recovery
FROM accounts a LEFT JOIN golden_borrowers USING (borrower_id)
WHERE opened_at < '2026-05-01' AND account_id IN (SELECT account_id FROM listed) AND account_id NOT IN (
    SELECT account_id FROM account_status_intervals s
    WHERE valid_from < '2026-05-01' AND (is_current OR valid_to >= '2026-05-01')
        AND s.status IN ('PAID', 'CLOSED', 'WRITEOFF'))
