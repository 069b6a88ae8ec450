-- Accounts per month by status at its start and at its end.
-- uses: report_months, account_status_intervals
SELECT month, was.status AS from_status, now.status AS to_status, count(*) AS account_count,
    coalesce(sum(a.outstanding_amount), 0) AS outstanding_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY month, was.status) AS roll_rate
FROM accounts a JOIN (SELECT month, month + INTERVAL 1 MONTH AS ends FROM report_months) ON opened_at < ends
LEFT JOIN account_status_intervals was
    ON was.account_id = a.account_id AND was.valid_from < month AND coalesce(was.valid_to, 'infinity') >= month
LEFT JOIN account_status_intervals now
    ON now.account_id = a.account_id AND now.valid_from < ends AND coalesce(now.valid_to, 'infinity') >= ends
GROUP BY month, was.status, now.status
