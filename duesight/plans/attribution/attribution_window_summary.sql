-- Latest-touch recovery per channel under three windows.
-- uses: valid_recoveries, earlier_touches
WITH credited AS (
    SELECT window_days, amount,
        coalesce(first(channel ORDER BY touched_at DESC, channel DESC), 'NO_PRIOR_INTERACTION') AS channel
    FROM (SELECT *, unnest([7, 14, 30]) AS window_days FROM valid_recoveries) r
    LEFT JOIN earlier_touches t ON t.load_seq = r.load_seq AND age_days <= window_days
    GROUP BY window_days, r.load_seq, amount
)
SELECT window_days, channel, count(*) AS payment_count, sum(amount) AS recovery,
    round_even(10000 * sum(amount) / sum(sum(amount)) OVER (PARTITION BY window_days), 0) / 100 AS recovery_share_pct
FROM credited GROUP BY window_days, channel
