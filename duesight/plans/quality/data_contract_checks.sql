-- Violations of each rule on the core feeds.
-- uses: key_profile, calls_in_utc
WITH found(dataset, rule, violations) AS (
    SELECT entity, 'null_key', null_ids FROM key_profile
    UNION ALL SELECT entity, 'duplicate_key', raw_rows - null_ids - unique_ids FROM key_profile
    UNION ALL SELECT 'accounts', 'missing_borrower_id', count(*) FROM accounts WHERE borrower_id IS NULL
    UNION ALL SELECT 'calls', 'missing_event_at', count(*) FROM calls WHERE event_at IS NULL
    UNION ALL SELECT 'calls', 'missing_account_id', count(*) FROM calls WHERE account_id IS NULL
    UNION ALL SELECT 'calls', 'missing_borrower_id', count(*) FROM calls WHERE borrower_id IS NULL
    UNION ALL SELECT 'calls', 'missing_agent_id', count(*) FROM calls WHERE agent_id IS NULL
    UNION ALL SELECT 'calls', 'invalid_time', count(event_at) FROM calls_in_utc WHERE event_at_utc IS NULL
    UNION ALL SELECT 'payments', 'missing_event_at', count(*) FROM payments WHERE event_at IS NULL
    UNION ALL SELECT 'payments', 'missing_account_id', count(*) FROM payments WHERE account_id IS NULL
    UNION ALL SELECT 'payments', 'missing_borrower_id', count(*) FROM payments WHERE borrower_id IS NULL
    UNION ALL SELECT 'payments', 'missing_amount', count(*) FROM payments WHERE amount IS NULL
    UNION ALL SELECT 'payments', 'missing_payment_reference', count(*) FROM payments WHERE payment_reference IS NULL
    UNION ALL SELECT 'payments', 'invalid_amount', count(*) FROM payments WHERE amount <= 0
    UNION ALL SELECT 'payments', 'invalid_status', count(*) FROM payments
    WHERE payment_status IS NULL OR payment_status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED')
)
SELECT dataset, rule, raw_rows AS checked_rows, violations, violations = 0 AS passed
FROM found JOIN key_profile ON entity = dataset
