-- Each recovery with its latest touch of the preceding 30 days.
-- uses: valid_recoveries, earlier_touches
SELECT payment_id, account_id, paid_at, amount, coalesce(t.channel, 'NO_PRIOR_INTERACTION') AS channel,
    interaction_id, touched_at, agent_id, campaign_id, vendor_id, 30 AS window_days, 'LATEST_TOUCH' AS method
FROM valid_recoveries r LEFT JOIN earlier_touches t ON t.load_seq = r.load_seq AND age_days <= 30
QUALIFY row_number() OVER (
    PARTITION BY r.load_seq
    ORDER BY touched_at DESC, t.channel DESC, interaction_id DESC NULLS LAST, agent_id DESC NULLS LAST,
        campaign_id DESC NULLS LAST, vendor_id DESC NULLS LAST) = 1
