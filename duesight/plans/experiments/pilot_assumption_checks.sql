-- Six fractions by arm, four months either side of 2026-05-01, and whether they moved apart.
-- uses: pilot_population, account_status_intervals, interaction_timeline, golden_calls, golden_payments
WITH open_months AS (
    SELECT a.account_id, month
    FROM accounts a
    JOIN range(DATE '2026-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) m(month) ON opened_at < month + INTERVAL 1 MONTH
    LEFT JOIN account_status_intervals s
        ON s.account_id = a.account_id AND valid_from < month AND coalesce(valid_to, 'infinity') >= month
    WHERE s.status IS NULL OR s.status NOT IN ('PAID', 'CLOSED', 'WRITEOFF')
), units(indicator, account_id, happened_at, hit) AS (
    SELECT 'eligibility_exits', account_id, month, NOT EXISTS (
        SELECT * FROM open_months n WHERE n.account_id = o.account_id AND n.month = o.month + INTERVAL 1 MONTH)
    FROM open_months o
    UNION ALL SELECT 'other_channels', account_id, touched_at, channel <> 'CALL' FROM interaction_timeline
    UNION ALL SELECT 'incomplete_calls', account_id, event_at_utc, agent_id IS NULL OR raw_borrower_id IS NULL
    FROM golden_calls
    UNION ALL SELECT 'incomplete_payments', account_id, event_at,
        borrower_id IS NULL OR amount IS NULL OR payment_reference IS NULL
    FROM payments
    UNION ALL SELECT 'late_payments', account_id, event_at, ingestion_at > event_at + INTERVAL 24 HOURS FROM payments
    UNION ALL SELECT 'duplicate_payments', account_id, event_at, load_seq NOT IN (SELECT load_seq FROM golden_payments)
    FROM payments
), cells AS (
    SELECT indicator, arm = 'TREATMENT' AS treated, happened_at >= '2026-05-01' AS post,
        avg(hit::INT) AS p, count(*) AS n
    FROM units JOIN pilot_population USING (account_id)
    WHERE happened_at >= '2026-01-01' AND happened_at < '2026-09-01'
    GROUP BY ALL
)
SELECT indicator,
    max(p) FILTER (treated AND NOT post) AS treated_pre, max(p) FILTER (treated AND post) AS treated_post,
    max(p) FILTER (NOT treated AND NOT post) AS control_pre, max(p) FILTER (NOT treated AND post) AS control_post,
    (treated_post - treated_pre) - (control_post - control_pre) AS differential_change,
    if(count(p) = 4, sqrt(sum(p * (1 - p) / n)), NULL) AS standard_error,
    coalesce(abs(differential_change) > 3 * standard_error, false) AS is_flagged
FROM (SELECT unnest(['eligibility_exits', 'other_channels', 'incomplete_calls', 'incomplete_payments',
    'late_payments', 'duplicate_payments']) AS indicator)
LEFT JOIN cells USING (indicator)
GROUP BY indicator
