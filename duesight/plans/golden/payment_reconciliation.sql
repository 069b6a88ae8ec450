-- Recovery at each stage of cleaning, against the golden figure.
-- uses: distinct_payments, golden_payments
WITH staged AS (
    SELECT 'RAW' AS stage, load_seq, payment_status, amount FROM payments
    UNION ALL SELECT 'EXACT_DEDUP', load_seq, payment_status, amount FROM distinct_payments
    UNION ALL SELECT 'GOLDEN', load_seq, payment_status, amount FROM golden_payments
), totals AS (
    SELECT stage, count(load_seq) AS payment_rows,
        count(*) FILTER (payment_status = 'SUCCESS' AND amount > 0) AS valid_payments,
        coalesce(sum(amount) FILTER (payment_status = 'SUCCESS' AND amount > 0), 0) AS successful_recovery
    FROM (VALUES ('RAW'), ('EXACT_DEDUP'), ('GOLDEN')) AS stages(stage) LEFT JOIN staged USING (stage) GROUP BY stage
)
SELECT t.*, t.successful_recovery - g.successful_recovery AS overstatement,
    100 * overstatement / nullif(g.successful_recovery, 0) AS overstatement_pct
FROM totals t JOIN totals g ON g.stage = 'GOLDEN'
