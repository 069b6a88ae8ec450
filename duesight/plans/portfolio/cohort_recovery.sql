-- Recovery by opening month and months on book.
-- uses: report_months, valid_recoveries
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, m.month)::INT AS months_on_book,
        count(DISTINCT a.account_id) AS cohort_accounts, count(DISTINCT r.account_id) AS paying_accounts,
        coalesce(sum(amount), 0) AS recovery
    FROM (SELECT account_id, date_trunc('month', opened_at)::DATE AS cohort_month FROM accounts) a
    JOIN report_months m ON m.month >= cohort_month
    LEFT JOIN valid_recoveries r ON r.account_id = a.account_id AND r.month = m.month
    GROUP BY ALL
)
SELECT *, sum(recovery) OVER (PARTITION BY cohort_month ORDER BY months_on_book) AS cumulative_recovery,
    cumulative_recovery / cohort_accounts AS cumulative_per_account
FROM cells
