-- Missing, orphaned and resolved rows per foreign key.
-- uses: golden_calls, golden_payments
WITH children(name, id, found) AS (
    SELECT 'account_borrower', borrower_id, borrower_id IN (SELECT borrower_id FROM borrowers) FROM accounts
    UNION ALL SELECT 'payment_account', account_id, account_id IN (SELECT account_id FROM accounts) FROM golden_payments
    UNION ALL SELECT 'call_account', account_id, account_id IN (SELECT account_id FROM accounts) FROM golden_calls
    UNION ALL SELECT 'call_agent', agent_id, agent_id IN (SELECT agent_id FROM agents) FROM golden_calls
)
SELECT link, count(name) AS child_rows, count(name) - count(id) AS missing_rows,
    count(id) FILTER (found IS NOT TRUE) AS orphan_rows, count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_ids,
    count(*) FILTER (found) AS resolved_rows
FROM (VALUES ('account_borrower'), ('payment_account'), ('call_account'), ('call_agent')) AS links(link)
LEFT JOIN children ON name = link
GROUP BY link
