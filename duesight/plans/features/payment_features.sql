-- Payment history per account before 2026-09-01.
-- uses: latest_touch_attribution
SELECT account_id, count(paid_at) AS successful_payment_count, coalesce(sum(amount), 0) AS successful_recovery,
    count(touched_at) AS touched_payment_count,
    avg((epoch_us(paid_at) - epoch_us(touched_at)) / 86400e6) AS days_from_last_interaction_to_payment
FROM accounts LEFT JOIN (SELECT * FROM latest_touch_attribution WHERE paid_at < '2026-09-01') USING (account_id)
GROUP BY account_id
