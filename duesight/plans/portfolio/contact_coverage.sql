-- Accounts ever and never called or attempted.
-- uses: valid_recoveries
WITH judged AS (
    SELECT account_id, dpd, unnest(['CALLED', 'ATTEMPTED']) AS activity,
        unnest([account_id IN (SELECT account_id FROM calls), account_id IN (SELECT account_id FROM call_attempts)])
            IS TRUE AS reached,
        (SELECT sum(amount) FROM valid_recoveries r WHERE r.account_id = a.account_id) AS paid
    FROM accounts a
)
SELECT activity, reached, count(account_id) AS account_count, avg(dpd) AS mean_dpd, coalesce(sum(paid), 0) AS recovery,
    recovery / nullif(account_count, 0) AS recovery_per_account
FROM (VALUES ('CALLED', true), ('CALLED', false), ('ATTEMPTED', true), ('ATTEMPTED', false)) AS grid(activity, reached)
LEFT JOIN judged USING (activity, reached) GROUP BY activity, reached
