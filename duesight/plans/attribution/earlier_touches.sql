-- Every touch at or before each recovery on its account, with its age in days.
-- uses: valid_recoveries, interaction_timeline
SELECT load_seq, t.* EXCLUDE (account_id), (epoch_us(paid_at) - epoch_us(touched_at)) / 86400e6 AS age_days
FROM valid_recoveries r JOIN interaction_timeline t ON t.account_id = r.account_id AND touched_at <= paid_at
