-- Control weights after twenty sweeps over four traits, adjusted account by account.
-- uses: pilot_population
WITH RECURSIVE raked(step, account_id, arm, traits, weight) AS (
    SELECT 0, account_id, arm, [risk_segment, loan_type, state, ((dpd > 30)::INT + (dpd > 90)::INT)::TEXT], 1::DOUBLE
    FROM pilot_population
    UNION ALL
    SELECT step + 1, account_id, arm, traits,
        if(arm = 'TREATMENT', 1, coalesce(weight * count(*) FILTER (arm = 'TREATMENT') OVER alike
            / nullif(sum(weight) FILTER (arm = 'CONTROL') OVER alike, 0), 0))
    FROM raked WHERE step < 80 WINDOW alike AS (PARTITION BY traits[step % 4 + 1])
)
SELECT account_id, arm, weight FROM raked WHERE step = 80
