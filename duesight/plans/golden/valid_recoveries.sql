-- The winning payments that count as recovery.
-- uses: ranked_payments
SELECT load_seq, payment_id, account_id, event_at AS paid_at, date_trunc('month', event_at)::DATE AS month, amount
FROM ranked_payments WHERE place = 1 AND is_valid_recovery
