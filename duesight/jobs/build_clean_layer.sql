-- Rows and flagged rows of the five clean tables.
-- uses: golden_accounts, distinct_calls, clean_payments
SELECT 'borrowers' AS table_name, count(*) AS rows_after_cleaning, count(*) FILTER (raw_rows > 1) AS flagged_rows
FROM (SELECT count(*) AS raw_rows FROM borrowers GROUP BY borrower_id)
UNION ALL SELECT 'accounts', count(*), count(*) FILTER (borrower_link_missing_flag OR borrower_link_unresolved_flag)
FROM golden_accounts
UNION ALL SELECT 'agents', count(*), 0 FROM (SELECT DISTINCT agent_id FROM agents)
UNION ALL SELECT 'calls', count(*), count(*) - count(agent_id) FROM distinct_calls
UNION ALL SELECT 'payments', count(*), 0 FROM clean_payments
