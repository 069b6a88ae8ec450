-- The raw rows of the five core feeds in one shape: own id, load order and business values.
SELECT 'borrowers' AS dataset, borrower_id AS record_id, load_seq,
    [borrower_id, name, phone, email, city, created_at::TEXT, updated_at::TEXT, state] AS content
FROM borrowers
UNION ALL SELECT 'accounts', account_id, NULL,
    [account_id, borrower_id, loan_type, principal_amount::TEXT, outstanding_amount::TEXT, dpd::TEXT, risk_segment,
        status, opened_at::TEXT, timezone, schema_version]
FROM accounts
UNION ALL SELECT 'agents', agent_id, load_seq,
    [agent_id, employee_code, agent_name, vendor_id, team, status, joined_at::TEXT, updated_at::TEXT]
FROM agents
UNION ALL SELECT 'calls', call_id, load_seq,
    [call_id, account_id, borrower_id, event_at::TEXT, agent_id, campaign_id, direction, vendor_id, call_status,
        duration_sec::TEXT, timezone]
FROM calls
UNION ALL SELECT 'payments', payment_id, load_seq,
    [payment_id, account_id, borrower_id, event_at::TEXT, payment_reference, amount::TEXT, payment_status,
        payment_method, provider_id]
FROM payments
