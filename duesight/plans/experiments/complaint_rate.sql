-- Complaints per thousand touches, each complaint with the vendor of its account's latest touch of its channel.
-- uses: pilot_population, interaction_timeline
WITH raised AS (
    SELECT row_number() OVER () AS number, *
    FROM (SELECT DISTINCT * FROM complaints WHERE account_id IS NOT NULL AND event_at IS NOT NULL)
), happenings AS (
    SELECT account_id, touched_at AS happened_at, channel, vendor_id, 1 AS touch, 0 AS complaint, 0 AS unlinked
    FROM interaction_timeline
    UNION ALL
    SELECT c.account_id, event_at, c.channel, vendor_id, 0, 1, (touched_at IS NULL)::INT
    FROM raised c LEFT JOIN interaction_timeline t ON t.account_id = c.account_id AND t.channel = c.channel
        AND touched_at BETWEEN event_at - INTERVAL 30 DAYS AND event_at
    QUALIFY row_number() OVER (
        PARTITION BY number
        ORDER BY touched_at DESC, interaction_id DESC NULLS LAST, t.agent_id DESC NULLS LAST,
            campaign_id DESC NULLS LAST, vendor_id DESC NULLS LAST) = 1
)
SELECT if(happened_at < '2026-05-01', 'PRE', 'POST') AS period, level,
    if(level IN ('CHANNEL', 'DETAIL'), h.channel, NULL) AS channel,
    if(level IN ('VENDOR', 'DETAIL'), h.vendor_id, NULL) AS vendor_id,
    if(level IN ('ARM', 'DETAIL'), p.arm, NULL) AS arm,
    sum(touch)::BIGINT AS touch_count, sum(complaint)::BIGINT AS complaint_count,
    sum(unlinked)::BIGINT AS unlinked_complaints,
    1000 * sum(complaint) / nullif(sum(touch), 0) AS complaints_per_thousand
FROM (SELECT *, unnest(['ALL', 'CHANNEL', 'VENDOR', 'ARM', 'DETAIL']) AS level FROM happenings) h
LEFT JOIN pilot_population p USING (account_id)
GROUP BY ALL
