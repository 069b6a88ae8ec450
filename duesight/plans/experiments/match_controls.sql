-- Coarsened exact matching weights.
-- uses: pilot_population
SELECT account_id, arm, count(*) FILTER (arm = 'TREATMENT') OVER stratum AS stratum_treated,
    count(*) FILTER (arm = 'CONTROL') OVER stratum AS stratum_controls,
    stratum_treated > 0 AND stratum_controls > 0 AS matched,
    CASE WHEN NOT matched THEN 0 WHEN arm = 'TREATMENT' THEN 1 ELSE stratum_treated / stratum_controls END AS weight
FROM pilot_population
WINDOW stratum AS (PARTITION BY risk_segment, loan_type, state, dpd > 30, dpd > 90, outstanding_amount >= 100000,
    prior_calls > 0, prior_recovery > 0)
