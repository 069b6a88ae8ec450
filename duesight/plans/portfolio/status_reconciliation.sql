-- Accounts per pair of master status and current history status.
-- uses: account_status_intervals
SELECT a.status AS master_status, s.status AS history_status, count(*) AS account_count,
    coalesce(sum(a.outstanding_amount), 0) AS outstanding_amount,
    (a.status IN ('PAID', 'CLOSED', 'WRITEOFF') IS TRUE) <> (s.status IN ('PAID', 'CLOSED', 'WRITEOFF') IS TRUE)
        AS collectability_differs
FROM accounts a LEFT JOIN account_status_intervals s ON s.account_id = a.account_id AND is_current
GROUP BY a.status, s.status
