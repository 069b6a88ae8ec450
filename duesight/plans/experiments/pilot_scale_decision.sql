-- Eleven criteria, each taken from the report that defines it, and the decision that they give.
-- uses: incremental_recovery, diff_in_diff, pilot_assumption_checks, pilot_secondary_outcomes, complaint_rate
-- uses: pilot_population, latest_touch_attribution
WITH coverage AS (
    SELECT arm, sum(if(touched_at IS NULL, 0, amount)) / sum(amount) AS share
    FROM latest_touch_attribution JOIN pilot_population USING (account_id)
    WHERE paid_at >= '2026-05-01' GROUP BY arm
), figures(criterion, value, threshold) AS (
    SELECT 'incremental_recovery', difference, 0::DOUBLE FROM incremental_recovery WHERE population = 'MATCHED'
    UNION ALL SELECT 'break_even', uplift_pct, 4.6 FROM incremental_recovery WHERE population = 'MATCHED'
    UNION ALL SELECT 'recovery_per_account', effect, 0 FROM diff_in_diff
    UNION ALL SELECT 'stable_data', count(*) FILTER (is_flagged), 0 FROM pilot_assumption_checks
    UNION ALL SELECT metric, treated_value, control_value FROM pilot_secondary_outcomes
    UNION ALL SELECT 'complaint_rate', max(complaints_per_thousand) FILTER (arm = 'TREATMENT'),
        max(complaints_per_thousand) FILTER (arm = 'CONTROL')
    FROM complaint_rate WHERE period = 'POST' AND level = 'ARM'
    UNION ALL SELECT 'attribution_coverage', max(share) FILTER (arm = 'TREATMENT'), max(share) FILTER (arm = 'CONTROL')
    FROM coverage
), judged AS (
    SELECT *, coalesce(CASE
        WHEN criterion IN ('incremental_recovery', 'break_even', 'recovery_per_account') THEN value > threshold
        WHEN criterion IN ('stable_data', 'cost_per_rupee_recovered', 'complaint_rate') THEN value <= threshold
        ELSE value >= threshold END, false) AS passed
    FROM figures
)
SELECT *, if(bool_and(passed) OVER (), 'SCALE', 'HOLD') AS decision FROM judged
