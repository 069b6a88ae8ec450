-- Monthly activity and recovery, with their changes.
-- uses: distinct_calls, valid_recoveries
WITH events(kind, happened, amount) AS (
    SELECT 'call', event_at_utc, 0 FROM distinct_calls
    UNION ALL SELECT 'attempt', event_at, 0 FROM (SELECT DISTINCT * FROM call_attempts)
    UNION ALL SELECT 'promise', created_at, 0 FROM (SELECT DISTINCT * FROM promises_to_pay)
    UNION ALL SELECT 'payment', paid_at, amount FROM valid_recoveries
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(happened)), max(happened), INTERVAL 1 MONTH))::DATE AS month
    FROM events
), monthly AS (
    SELECT month, count(*) FILTER (kind = 'call') AS call_count, count(*) FILTER (kind = 'attempt') AS attempt_count,
        count(*) FILTER (kind = 'promise') AS ptps_created, coalesce(sum(amount), 0) AS recovery
    FROM months LEFT JOIN events ON date_trunc('month', happened) = month GROUP BY month
)
SELECT now.*, 100 * (now.call_count - was.call_count) / nullif(was.call_count, 0) AS call_change_pct,
    100 * (now.attempt_count - was.attempt_count) / nullif(was.attempt_count, 0) AS attempt_change_pct,
    100 * (now.ptps_created - was.ptps_created) / nullif(was.ptps_created, 0) AS ptp_change_pct,
    100 * (now.recovery - was.recovery) / nullif(was.recovery, 0) AS recovery_change_pct
FROM monthly now LEFT JOIN monthly was ON was.month + INTERVAL 1 MONTH = now.month
