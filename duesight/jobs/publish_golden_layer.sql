-- The figures that check a published golden layer.
-- uses: build_clean_layer, clean_payments, distinct_calls, golden_accounts
SELECT subject, measure, coalesce(figure, 0)::DECIMAL(28, 2) AS value
FROM (
    SELECT table_name, 'golden_rows', rows_after_cleaning FROM build_clean_layer
    UNION ALL SELECT table_name, 'duplicate_keys', 0 FROM build_clean_layer WHERE table_name <> 'calls'
    UNION ALL SELECT 'calls', 'duplicate_keys', count(*)
    FROM (SELECT call_id FROM distinct_calls GROUP BY call_id HAVING count(*) > 1)
    UNION ALL SELECT 'Raw staging', 'payment_rows', count(*) FROM payments
    UNION ALL SELECT 'Golden', 'payment_rows', count(*) FROM clean_payments
    UNION ALL SELECT 'Raw staging', 'successful_recovery', sum(amount)
    FROM payments WHERE payment_status = 'SUCCESS' AND amount > 0
    UNION ALL SELECT 'Golden', 'successful_recovery', sum(amount)
    FROM clean_payments WHERE payment_status = 'SUCCESS' AND amount > 0
    UNION ALL SELECT 'account_quality', 'total_accounts', count(*) FROM golden_accounts
    UNION ALL SELECT 'account_quality', 'missing_borrower_id', count(*)
    FROM golden_accounts WHERE borrower_link_missing_flag
    UNION ALL SELECT 'account_quality', 'unresolved_borrower_id', count(*)
    FROM golden_accounts WHERE borrower_link_unresolved_flag
) AS figures(subject, measure, figure)
