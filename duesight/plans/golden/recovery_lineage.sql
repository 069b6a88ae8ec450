-- The fate of each raw payment row.
-- uses: distinct_payments, ranked_payments
SELECT p.load_seq, p.payment_id, w.load_seq AS golden_load_seq,
    CASE WHEN p.load_seq NOT IN (SELECT load_seq FROM distinct_payments) THEN 'EXACT_DUPLICATE'
        WHEN p.place > 1 THEN 'SUPERSEDED'
        WHEN NOT p.is_valid_recovery THEN 'NOT_RECOVERY'
        WHEN p.event_at IS NULL THEN 'UNDATED'
        ELSE 'COUNTED' END AS fate,
    if(p.place = 1 AND p.is_valid_recovery, date_trunc('month', p.event_at)::DATE, NULL) AS month,
    if(month IS NULL, 0, p.amount) AS counted_amount
FROM ranked_payments p JOIN ranked_payments w ON w.payment_id IS NOT DISTINCT FROM p.payment_id AND w.place = 1
