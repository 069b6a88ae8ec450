-- Rows per time zone and per non-null status.
SELECT 'calls' AS dataset, 'timezone' AS field, timezone AS value, count(*) AS row_count FROM calls GROUP BY timezone
UNION ALL SELECT 'account_status_history', 'status', status, count(*)
FROM account_status_history WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'promises_to_pay', 'status', status, count(*)
FROM promises_to_pay WHERE status IS NOT NULL GROUP BY status
