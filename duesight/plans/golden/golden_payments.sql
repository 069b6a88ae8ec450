-- The winning version of each payment, with id and payment reference counts.
-- uses: distinct_payments, ranked_payments
WITH id_reuse AS (
    SELECT payment_id, count(*) AS payment_id_rows, count(DISTINCT account_id) AS payment_accounts,
        count(DISTINCT event_at) AS payment_times, count(DISTINCT payment_status) AS payment_statuses
    FROM distinct_payments GROUP BY payment_id
), reference_reuse AS (
    SELECT payment_reference, count(*) AS reference_row_count, count(DISTINCT account_id) AS reference_account_count
    FROM distinct_payments GROUP BY payment_reference
)
SELECT payment_id, account_id, coalesce(master_borrower_id, p.borrower_id) AS borrower_id, event_at,
    payment_reference, amount, payment_status, payment_method, provider_id, load_seq,
    payment_id_rows, payment_accounts, payment_times, payment_statuses,
    coalesce(payment_id_rows > 1, false) AS payment_id_conflict_flag,
    p.borrower_id AS raw_borrower_id,
    if(master_borrower_id IS NULL, 'raw_event_borrower', 'account_master') AS borrower_resolution_rule,
    coalesce(master_borrower_id <> p.borrower_id, false) AS borrower_id_mismatch_flag,
    master_borrower_id IS NULL AS account_missing_flag,
    reference_row_count, reference_account_count,
    coalesce(reference_account_count > 1, false) AS payment_reference_collision_flag,
    is_valid_recovery, event_at AS event_at_utc
FROM ranked_payments p LEFT JOIN id_reuse USING (payment_id) LEFT JOIN reference_reuse USING (payment_reference)
WHERE place = 1
