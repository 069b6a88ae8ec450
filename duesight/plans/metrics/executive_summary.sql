-- The headline figures in one row.
-- uses: payment_reconciliation, recovery_trend, ptp_kept_rate, latest_touch_attribution
-- uses: golden_borrowers, golden_accounts
SELECT successful_recovery AS golden_recovery,
    (SELECT overstatement FROM payment_reconciliation WHERE stage = 'RAW') AS raw_overstatement,
    (SELECT gross_change_pct FROM recovery_trend WHERE month = '2026-03-01') AS gross_change_pct,
    (SELECT per_account_change_pct FROM recovery_trend WHERE month = '2026-03-01') AS per_account_change_pct,
    (SELECT kept_rate_pct FROM ptp_kept_rate WHERE basis = 'DISTINCT') AS kept_rate_pct,
    100 * (SELECT coalesce(sum(amount), 0) FROM latest_touch_attribution WHERE channel = 'NO_PRIOR_INTERACTION')
        / nullif(successful_recovery, 0) AS unattributed_pct,
    100 * 1e8 / nullif(successful_recovery, 0) AS break_even_uplift_pct,
    (SELECT count(*) FROM golden_borrowers WHERE borrower_profile_conflict_flag) AS conflicting_borrowers,
    (SELECT count(*) FROM golden_accounts WHERE borrower_link_missing_flag OR borrower_link_unresolved_flag)
        AS unlinked_accounts,
    (SELECT count(*) FROM calls WHERE agent_id IS NULL) AS calls_without_agent
FROM payment_reconciliation WHERE stage = 'GOLDEN'
