-- Eligibility as known when each month began, against final eligibility.
-- uses: report_months, eligible_portfolio
WITH known AS (
    SELECT a.account_id, month
    FROM accounts a JOIN report_months ON opened_at < month + INTERVAL 1 MONTH
    LEFT JOIN account_status_history h
        ON h.account_id = a.account_id AND h.status IS NOT NULL AND event_at < month AND recorded_at < month
    GROUP BY a.account_id, month
    HAVING coalesce(first(h.status ORDER BY event_at DESC, recorded_at DESC, h.status DESC), '')
        NOT IN ('PAID', 'CLOSED', 'WRITEOFF')
), views AS (
    SELECT month, k.account_id IS NOT NULL AS in_known, f.account_id IS NOT NULL AS in_final
    FROM known k FULL JOIN eligible_portfolio f USING (account_id, month)
)
SELECT month, count(*) FILTER (in_known) AS eligible_as_known, count(*) FILTER (in_final) AS eligible_final,
    count(*) FILTER (NOT in_final) AS wrongly_included, count(*) FILTER (NOT in_known) AS wrongly_excluded
FROM report_months LEFT JOIN views USING (month) GROUP BY month
