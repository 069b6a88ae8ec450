-- The return on 10 crore under three uplifts.
-- uses: valid_recoveries
SELECT *, base_recovery_cr * uplift_pct / 100 AS incremental_recovery_cr, incremental_recovery_cr - 10 AS net_value_cr,
    10 * net_value_cr AS roi_pct, 1000 / nullif(base_recovery_cr, 0) AS break_even_uplift_pct
FROM (
    SELECT unnest(['Downside', 'Base', 'Upside']) AS scenario, unnest([2, 5, 10]) AS uplift_pct,
        coalesce(sum(amount), 0) / 1e7 AS base_recovery_cr
    FROM valid_recoveries
)
