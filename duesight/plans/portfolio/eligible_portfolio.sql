-- The accounts open for collection in each report month.
-- uses: report_months, account_status_intervals, valid_recoveries
SELECT a.account_id, m.month, risk_segment, loan_type, outstanding_amount, count(amount) AS valid_payments,
    coalesce(sum(amount), 0) AS recovery
FROM accounts a JOIN report_months m ON opened_at < m.month + INTERVAL 1 MONTH
LEFT JOIN account_status_intervals s
    ON s.account_id = a.account_id AND valid_from < m.month AND coalesce(valid_to, 'infinity') >= m.month
LEFT JOIN valid_recoveries r ON r.account_id = a.account_id AND r.month = m.month
WHERE s.status IS NULL OR s.status NOT IN ('PAID', 'CLOSED', 'WRITEOFF')
GROUP BY ALL
