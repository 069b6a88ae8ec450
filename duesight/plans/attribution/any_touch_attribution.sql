-- Recovery with any earlier touch, per lookback and channel.
-- uses: valid_recoveries, earlier_touches
WITH grid AS (
    SELECT *, unnest(['CALL', 'SMS', 'WHATSAPP', 'FIELD_VISIT', 'ANY']) AS channel
    FROM (VALUES ('7', 7), ('14', 14), ('30', 30), ('UNBOUNDED', NULL)) AS lookbacks(lookback, max_age)
), youngest AS (
    SELECT load_seq, amount, coalesce(channel, 'ANY') AS touched_by, min(age_days) AS age_days
    FROM earlier_touches JOIN valid_recoveries USING (load_seq) GROUP BY load_seq, amount, ROLLUP (channel)
)
SELECT lookback, channel, count(load_seq) AS payment_count, coalesce(sum(amount), 0) AS recovery,
    100 * recovery / (SELECT sum(amount) FROM valid_recoveries) AS recovery_share_pct
FROM grid LEFT JOIN youngest ON touched_by = channel AND (max_age IS NULL OR age_days <= max_age)
GROUP BY lookback, channel
