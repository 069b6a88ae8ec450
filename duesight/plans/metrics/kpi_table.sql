-- The ten monthly indicators, each taken from the report that defines it.
-- uses: recovery_trend, recovery_rate, contact_rate, recovery_per_agent_hour, cost_per_rupee_recovered
-- uses: ptp_rate, financial_checks, latest_touch_attribution
WITH figures(month, metric, value) AS (
    SELECT month, 'successful_recovery', gross_recovery::DOUBLE FROM recovery_trend
    UNION ALL SELECT month, 'recovery_per_eligible_account', recovery_per_eligible_account FROM recovery_trend
    UNION ALL SELECT month, 'recovery_rate', r.recovery_rate FROM recovery_rate r WHERE level = 'ALL'
    UNION ALL SELECT month, 'contact_rate', r.contact_rate FROM contact_rate r WHERE level = 'ALL'
    UNION ALL SELECT month, 'recovery_per_agent_hour', r.recovery_per_agent_hour
    FROM recovery_per_agent_hour r WHERE level = 'ALL'
    UNION ALL SELECT month, 'cost_per_rupee_recovered', cost_per_rupee
    FROM cost_per_rupee_recovered WHERE channel = 'ALL'
    UNION ALL SELECT month, 'ptp_rate', r.ptp_rate FROM ptp_rate r
    UNION ALL SELECT month, 'duplicate_payment_rate', duplicate_payment_rate FROM financial_checks
    UNION ALL SELECT date_trunc('month', created_at)::DATE, 'ptp_kept_rate', avg((status = 'KEPT')::INT)
    FROM (SELECT DISTINCT * FROM promises_to_pay) WHERE status IN ('KEPT', 'BROKEN') GROUP BY 1
    UNION ALL SELECT date_trunc('month', paid_at)::DATE, 'attribution_coverage',
        sum(if(touched_at IS NULL, 0, amount)) / sum(amount)
    FROM latest_touch_attribution GROUP BY 1
), grid AS (
    SELECT month, unnest(['successful_recovery', 'recovery_per_eligible_account', 'recovery_rate', 'contact_rate',
        'recovery_per_agent_hour', 'cost_per_rupee_recovered', 'ptp_rate', 'duplicate_payment_rate', 'ptp_kept_rate',
        'attribution_coverage']) AS metric
    FROM recovery_trend
)
SELECT * FROM grid LEFT JOIN figures USING (month, metric)
