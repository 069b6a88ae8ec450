-- Standardised mean differences before and after matching.
-- uses: pilot_population, match_controls
WITH people AS (
    SELECT *, arm = 'TREATMENT' AS treated FROM pilot_population JOIN match_controls USING (account_id, arm)
), categories AS (
    SELECT treated, weight, unnest(['risk_segment', 'loan_type', 'state']) AS covariate,
        unnest([risk_segment, loan_type, state]) AS category
    FROM people
), levels AS (
    SELECT DISTINCT covariate, category AS level FROM categories WHERE category IS NOT NULL
), measured AS (
    SELECT unnest(['dpd', 'outstanding_amount', 'prior_calls', 'prior_recovery']) AS covariate, NULL AS level, treated,
        weight, unnest([dpd::DOUBLE, outstanding_amount, prior_calls, prior_recovery]) AS x
    FROM (SELECT 1) LEFT JOIN people ON true
    UNION ALL SELECT covariate, level, treated, weight, if(category = level, 1, 0)
    FROM categories JOIN levels USING (covariate)
), means AS (
    SELECT covariate, level, avg(x) FILTER (treated) AS treated_mean, avg(x) FILTER (NOT treated) AS control_mean,
        sum(x * weight) FILTER (treated) / nullif(sum(weight) FILTER (treated AND x IS NOT NULL), 0)
            AS matched_treated_mean,
        sum(x * weight) FILTER (NOT treated) / nullif(sum(weight) FILTER (NOT treated AND x IS NOT NULL), 0)
            AS matched_control_mean,
        nullif(sqrt((var_samp(x) FILTER (treated) + var_samp(x) FILTER (NOT treated)) / 2), 0) AS spread
    FROM measured GROUP BY covariate, level
)
SELECT * EXCLUDE (spread), (treated_mean - control_mean) / spread AS smd_before,
    (matched_treated_mean - matched_control_mean) / spread AS smd_after
FROM means
