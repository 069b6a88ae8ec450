-- Treated minus control recovery per account, plain and matched.
-- uses: pilot_population, match_controls
WITH weighted AS (
    SELECT 'ALL' AS population, arm, 1::DOUBLE AS weight, post_recovery::DOUBLE AS outcome FROM pilot_population
    UNION ALL SELECT 'MATCHED', arm, weight, post_recovery
    FROM pilot_population JOIN match_controls USING (account_id, arm) WHERE matched
), means AS (
    SELECT population, arm, sum(weight * outcome) / sum(weight) AS mean FROM weighted GROUP BY population, arm
), arms AS (
    SELECT population, arm, mean, count(*) AS size, sum((weight * (outcome - mean)) ** 2) / sum(weight) ** 2 AS variance
    FROM weighted JOIN means USING (population, arm) GROUP BY population, arm, mean
)
SELECT p.population, coalesce(t.size, 0) AS treated_accounts, coalesce(c.size, 0) AS control_accounts,
    t.mean AS treated_mean, c.mean AS control_mean, t.mean - c.mean AS difference,
    sqrt(t.variance + c.variance) AS standard_error, 100 * difference / nullif(c.mean, 0) AS uplift_pct,
    difference * t.size AS incremental_total, coalesce(uplift_pct > 4.6, false) AS beats_break_even
FROM (VALUES ('ALL'), ('MATCHED')) AS p(population)
LEFT JOIN arms t ON t.population = p.population AND t.arm = 'TREATMENT'
LEFT JOIN arms c ON c.population = p.population AND c.arm = 'CONTROL'
