-- Messaging history per account before 2026-09-01.
SELECT account_id, count(*) FILTER (channel = 'SMS') AS sms_event_count,
    count(*) FILTER (channel = 'WHATSAPP') AS whatsapp_event_count,
    max(event_at) FILTER (channel = 'SMS') AS last_sms_at,
    max(event_at) FILTER (channel = 'WHATSAPP') AS last_whatsapp_at,
    sms_event_count + whatsapp_event_count > 0 AS digital_engagement_flag
FROM accounts LEFT JOIN (SELECT DISTINCT * FROM message_events WHERE event_at < '2026-09-01') USING (account_id)
GROUP BY account_id
