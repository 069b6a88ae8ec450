-- The most complete row of each payment id, judged on the row as received.
SELECT * FROM payments
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY list_count([account_id, borrower_id, event_at::TEXT, payment_reference, amount::TEXT, payment_status,
        payment_method, provider_id]) DESC, event_at DESC NULLS LAST, load_seq) = 1
