-- Distinct promises by maturity on 2026-09-01 and by status.
SELECT CASE WHEN promised_date IS NULL THEN 'UNDATED' WHEN promised_date > '2026-09-01' THEN 'NOT_DUE'
        ELSE 'MATURE' END AS maturity,
    status, count(*) AS ptp_count, coalesce(sum(promised_amount), 0) AS promised_amount
FROM (SELECT DISTINCT * FROM promises_to_pay) GROUP BY maturity, status
