-- Recovery per sequence of channels in the 30 days before payment.
-- uses: valid_recoveries, earlier_touches
WITH steps AS (
    SELECT load_seq, channel, max(touched_at) AS latest, count(*) AS touches
    FROM earlier_touches WHERE age_days <= 30 GROUP BY load_seq, channel
), paths AS (
    SELECT load_seq, string_agg(channel, '>' ORDER BY latest, channel) AS channels, sum(touches) AS touches
    FROM steps GROUP BY load_seq
)
SELECT coalesce(channels, 'NO_PRIOR_INTERACTION') AS path, count(*) AS payment_count, sum(amount) AS recovery,
    coalesce(sum(touches), 0)::BIGINT AS touch_count
FROM valid_recoveries LEFT JOIN paths USING (load_seq) GROUP BY path
