-- Every copy beyond the first.
-- uses: distinct_borrowers, distinct_calls, distinct_payments
SELECT dataset, record_id, 'EXACT_DUPLICATE' AS reason_code, 'REJECT' AS action,
    'Exact duplicate ' || kind || ' removed.' AS detail
FROM (
    SELECT 'borrowers', borrower_id, 'borrower snapshot' FROM borrowers ANTI JOIN distinct_borrowers USING (load_seq)
    UNION ALL SELECT 'calls', call_id, 'call event' FROM calls ANTI JOIN distinct_calls USING (load_seq)
    UNION ALL SELECT 'payments', payment_id, 'payment event' FROM payments ANTI JOIN distinct_payments USING (load_seq)
) AS copies(dataset, record_id, kind)
