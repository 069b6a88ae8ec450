-- Nulls in the important fields.
SELECT dataset, field, total - filled AS missing,
    round_even(10000 * (total - filled) / nullif(total, 0), 0) / 100 AS missing_pct
FROM (
    SELECT 'accounts', 'borrower_id', count(*), count(borrower_id) FROM accounts
    UNION ALL SELECT 'borrowers', 'email', count(*), count(email) FROM borrowers
    UNION ALL SELECT 'borrowers', 'phone', count(*), count(phone) FROM borrowers
    UNION ALL SELECT 'call_attempts', 'vendor_id', count(*), count(vendor_id) FROM call_attempts
    UNION ALL SELECT 'calls', 'agent_id', count(*), count(agent_id) FROM calls
    UNION ALL SELECT 'field_visits', 'scheduled_at', count(*), count(scheduled_at) FROM field_visits
    UNION ALL SELECT 'payments', 'payment_reference', count(*), count(payment_reference) FROM payments
) AS counts(dataset, field, total, filled)
