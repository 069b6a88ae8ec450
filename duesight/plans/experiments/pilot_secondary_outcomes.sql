-- Five rates per arm, over events from 2026-05-01 on.
-- uses: pilot_population, distinct_calls, priced_touches, latest_touch_attribution, agent_session_hours
WITH recent_calls AS (
    SELECT * FROM distinct_calls WHERE event_at_utc >= '2026-05-01'
), arm_hours AS (
    SELECT arm, count(*) / (SELECT count(*) FROM recent_calls) * (
        SELECT sum(session_hours) FROM agent_session_hours WHERE agent_id IS NOT NULL AND login_at >= '2026-05-01'
    ) AS logged
    FROM recent_calls JOIN pilot_population USING (account_id) GROUP BY arm
), figures(metric, arm, value) AS (
    SELECT 'contact_rate', arm, count(*) FILTER (call_status = 'ANSWERED') / count(*)
    FROM recent_calls JOIN pilot_population USING (account_id) GROUP BY arm
    UNION ALL SELECT 'ptp_rate', arm,
        count(*) FILTER (account_id IN (SELECT account_id FROM promises_to_pay WHERE created_at >= '2026-05-01'))
        / nullif(count(*) FILTER (
            account_id IN (SELECT account_id FROM call_attempts WHERE event_at >= '2026-05-01')), 0)
    FROM pilot_population GROUP BY arm
    UNION ALL SELECT 'ptp_kept_rate', arm, avg((status = 'KEPT')::INT)
    FROM (SELECT DISTINCT * FROM promises_to_pay) JOIN pilot_population USING (account_id)
    WHERE created_at >= '2026-05-01' AND status IN ('KEPT', 'BROKEN') GROUP BY arm
    UNION ALL SELECT 'cost_per_rupee_recovered', arm, coalesce(sum(cost), 0) / nullif(sum(post_recovery), 0)
    FROM pilot_population LEFT JOIN (
        SELECT account_id, sum(price) AS cost FROM priced_touches WHERE touched_at >= '2026-05-01' GROUP BY account_id
    ) USING (account_id) GROUP BY arm
    UNION ALL SELECT 'recovery_per_agent_hour', arm,
        coalesce(sum(amount) FILTER (agent_id IS NOT NULL AND paid_at >= '2026-05-01'), 0) / logged
    FROM pilot_population JOIN arm_hours USING (arm) LEFT JOIN latest_touch_attribution USING (account_id)
    GROUP BY arm, logged
)
SELECT metric, max(value) FILTER (arm = 'TREATMENT') AS treated_value,
    max(value) FILTER (arm = 'CONTROL') AS control_value, treated_value - control_value AS difference
FROM (SELECT unnest(['contact_rate', 'ptp_rate', 'ptp_kept_rate', 'cost_per_rupee_recovered',
    'recovery_per_agent_hour']) AS metric)
LEFT JOIN figures USING (metric) GROUP BY metric
