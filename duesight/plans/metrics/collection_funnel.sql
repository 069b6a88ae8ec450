-- Accounts passing each stage in order within a month.
-- uses: distinct_calls, valid_recoveries
WITH targeted AS (
    SELECT account_id, date_trunc('month', target_date)::DATE AS month, min(target_date)::TIMESTAMP AS t0
    FROM daily_targeting WHERE account_id IS NOT NULL AND target_date IS NOT NULL GROUP BY ALL
), attempted AS (
    SELECT *, (SELECT min(event_at) FROM call_attempts e
        WHERE e.account_id = s.account_id AND event_at >= t0 AND event_at < s.month + INTERVAL 1 MONTH) AS t1
    FROM targeted s
), contacted AS (
    SELECT *, (SELECT min(event_at_utc) FROM distinct_calls e
        WHERE e.account_id = s.account_id AND call_status = 'ANSWERED' AND event_at_utc >= t1
            AND event_at_utc < s.month + INTERVAL 1 MONTH) AS t2
    FROM attempted s
), promised AS (
    SELECT *, (SELECT min(created_at) FROM promises_to_pay e
        WHERE e.account_id = s.account_id AND created_at >= t2 AND created_at < s.month + INTERVAL 1 MONTH) AS t3
    FROM contacted s
), paid AS (
    SELECT *, (SELECT min(paid_at) FROM valid_recoveries e
        WHERE e.account_id = s.account_id AND paid_at >= t3 AND e.month = s.month) AS t4
    FROM promised s
)
SELECT month, count(t0) AS targeted, count(t1) AS attempted, count(t2) AS contacted, count(t3) AS promised,
    count(t4) AS paid, count(t4) / count(t0) AS conversion_rate
FROM paid GROUP BY month
