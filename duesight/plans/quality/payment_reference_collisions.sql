-- Payment references on several accounts.
-- uses: distinct_payments, golden_payments
SELECT payment_reference, count(*) AS reference_row_count, count(DISTINCT account_id) AS reference_account_count,
    count(DISTINCT payment_id) AS payment_ids,
    coalesce(sum(amount) FILTER (load_seq IN (SELECT load_seq FROM golden_payments WHERE is_valid_recovery)), 0)
        AS golden_recovery
FROM distinct_payments WHERE payment_reference IS NOT NULL
GROUP BY payment_reference HAVING count(DISTINCT account_id) > 1
