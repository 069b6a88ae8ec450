-- Accounts per arm for 80% power at 5% significance; z adds the two normal quantiles.
-- uses: pilot_population
WITH controls AS (
    SELECT avg(post_recovery) AS mean, var_samp(post_recovery) AS variance, count(*) AS size,
        (SELECT count(*) FROM pilot_population WHERE arm = 'TREATMENT') AS treated,
        1.959963984540054::DOUBLE + 0.8416212335729144 AS z
    FROM pilot_population WHERE arm = 'CONTROL'
)
SELECT scenario, uplift_pct,
    ceil(2 * z * z * variance / nullif(mean * uplift_pct / 100, 0) ** 2)::BIGINT AS accounts_per_arm,
    100 * z * sqrt(variance / nullif(treated, 0) + variance / size) / nullif(mean, 0) AS smallest_detectable_pct,
    coalesce(smallest_detectable_pct <= uplift_pct, false) AS detectable
FROM (
    SELECT *, unnest(['Downside', 'Base', 'Upside', 'Break-even']) AS scenario,
        unnest([2, 5, 10, 4.6])::DOUBLE AS uplift_pct
    FROM controls
)
