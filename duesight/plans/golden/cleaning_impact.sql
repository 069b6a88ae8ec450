-- Row counts and recovery before and after cleaning.
-- uses: golden_borrowers, golden_accounts, golden_agents, golden_calls, golden_payments
SELECT metric, before::DECIMAL(28, 2) AS raw_value, after::DECIMAL(28, 2) AS golden_value,
    (after - before)::DECIMAL(28, 2) AS delta
FROM (
    SELECT 'raw_borrower_rows', count(*), (SELECT count(*) FROM golden_borrowers) FROM borrowers
    UNION ALL SELECT 'raw_account_rows', count(*), (SELECT count(*) FROM golden_accounts) FROM accounts
    UNION ALL SELECT 'raw_agent_rows', count(*), (SELECT count(*) FROM golden_agents) FROM agents
    UNION ALL SELECT 'raw_call_rows', count(*), (SELECT count(*) FROM golden_calls) FROM calls
    UNION ALL SELECT 'raw_payment_rows', count(*), (SELECT count(*) FROM golden_payments) FROM payments
    UNION ALL SELECT 'successful_payment_amount', coalesce(sum(amount), 0),
        (SELECT coalesce(sum(amount), 0) FROM golden_payments WHERE is_valid_recovery)
    FROM payments WHERE payment_status = 'SUCCESS' AND amount > 0
) AS figures(metric, before, after)
