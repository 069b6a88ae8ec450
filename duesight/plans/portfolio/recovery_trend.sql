-- Monthly gross recovery and recovery per eligible account, with their changes.
-- uses: report_months, eligible_portfolio, valid_recoveries
WITH monthly AS (
    SELECT month,
        (SELECT coalesce(sum(amount), 0) FROM valid_recoveries r WHERE r.month = m.month) AS gross_recovery,
        (SELECT count(*) FROM eligible_portfolio e WHERE e.month = m.month) AS eligible_accounts
    FROM report_months m
), divided AS (
    SELECT *, gross_recovery / nullif(eligible_accounts, 0) AS recovery_per_eligible_account FROM monthly
)
SELECT now.*, 100 * (now.gross_recovery - was.gross_recovery) / nullif(was.gross_recovery, 0) AS gross_change_pct,
    100 * (now.recovery_per_eligible_account - was.recovery_per_eligible_account)
        / nullif(was.recovery_per_eligible_account, 0) AS per_account_change_pct
FROM divided now LEFT JOIN divided was ON was.month + INTERVAL 1 MONTH = now.month
