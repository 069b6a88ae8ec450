-- Entrants, stayers and exits per month.
-- uses: report_months, eligible_portfolio, valid_recoveries
WITH paid AS (
    SELECT account_id, month, sum(amount) AS amount FROM valid_recoveries GROUP BY ALL
), moved AS (
    SELECT account_id, month,
        CASE WHEN was.month IS NULL THEN 'ENTRANT' WHEN now.month IS NULL THEN 'EXIT' ELSE 'STAYER' END AS movement
    FROM eligible_portfolio now
    FULL JOIN (SELECT account_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM eligible_portfolio) was
        USING (account_id, month)
), grid AS (
    SELECT month, unnest(['ENTRANT', 'STAYER', 'EXIT']) AS movement
    FROM report_months WHERE month > (SELECT min(month) FROM report_months)
)
SELECT g.month, g.movement, count(m.account_id) AS account_count, coalesce(sum(now.amount), 0) AS recovery,
    coalesce(sum(was.amount), 0) AS previous_recovery, recovery / nullif(account_count, 0) AS recovery_per_account
FROM grid g LEFT JOIN moved m ON m.month = g.month AND m.movement = g.movement
LEFT JOIN paid now ON now.account_id = m.account_id AND now.month = g.month
LEFT JOIN paid was ON was.account_id = m.account_id AND was.month + INTERVAL 1 MONTH = g.month
GROUP BY g.month, g.movement
