-- The first of each group of equal payment rows.
SELECT * FROM payments
QUALIFY row_number() OVER (
    PARTITION BY payment_id, account_id, borrower_id, event_at, payment_reference, amount, payment_status,
        payment_method, provider_id
    ORDER BY load_seq) = 1
