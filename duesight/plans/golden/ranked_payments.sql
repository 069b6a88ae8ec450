-- Raw payment rows with the master's borrower and their place among the rows of their id; 1 is the winner.
SELECT p.*, a.borrower_id AS master_borrower_id,
    coalesce(payment_status = 'SUCCESS' AND amount > 0, false) AS is_valid_recovery,
    row_number() OVER (
        PARTITION BY payment_id
        ORDER BY (account_id IS NULL)::INT + (coalesce(a.borrower_id, p.borrower_id) IS NULL)::INT
            + (event_at IS NULL)::INT + (payment_reference IS NULL)::INT + (amount IS NULL)::INT
            + (payment_status IS NULL)::INT + (payment_method IS NULL)::INT + (provider_id IS NULL)::INT,
            event_at DESC NULLS LAST, load_seq) AS place
FROM payments p LEFT JOIN accounts a USING (account_id)
