-- Distinct promises by status and by what was paid up to three days after their date.
-- uses: valid_recoveries
WITH judged AS (
    SELECT *, (SELECT sum(amount) FROM valid_recoveries r
        WHERE r.account_id = p.account_id AND paid_at >= created_at AND paid_at::DATE <= promised_date + 3) AS paid
    FROM (SELECT DISTINCT * FROM promises_to_pay) p
)
SELECT status,
    CASE WHEN (account_id IS NOT NULL AND created_at::DATE <= promised_date + 3 AND judged.promised_amount > 0)
            IS NOT TRUE THEN 'UNVERIFIABLE'
        WHEN paid IS NULL THEN 'UNPAID' WHEN paid < judged.promised_amount THEN 'PAID_IN_PART'
        ELSE 'PAID_IN_FULL' END AS outcome,
    count(*) AS ptp_count, coalesce(sum(promised_amount), 0) AS promised_amount
FROM judged GROUP BY status, outcome
