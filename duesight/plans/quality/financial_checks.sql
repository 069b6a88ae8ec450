-- Duplicates, negative amounts and the raw-to-golden gap per month.
-- uses: ranked_payments
SELECT date_trunc('month', event_at)::DATE AS month, count(*) AS raw_rows,
    count(*) FILTER (place > 1) AS duplicate_rows, duplicate_rows / raw_rows AS duplicate_payment_rate,
    count(*) FILTER (amount < 0) AS negative_rows, coalesce(sum(amount) FILTER (amount < 0), 0) AS negative_amount,
    coalesce(sum(amount) FILTER (is_valid_recovery), 0) AS raw_recovery,
    coalesce(sum(amount) FILTER (is_valid_recovery AND place = 1), 0) AS golden_recovery,
    raw_recovery - golden_recovery AS overstatement
FROM ranked_payments GROUP BY month
