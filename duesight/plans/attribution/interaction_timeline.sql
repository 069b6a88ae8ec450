-- Distinct calls, messages and visits that have an account and a time.
-- uses: distinct_calls
SELECT * FROM (
    SELECT account_id, event_at_utc AS touched_at, 'CALL' AS channel, call_id AS interaction_id, agent_id,
        campaign_id, vendor_id
    FROM distinct_calls
    UNION ALL SELECT account_id, event_at, channel, interaction_id, NULL, campaign_id, vendor_id
    FROM (SELECT DISTINCT * FROM message_events)
    UNION ALL SELECT account_id, event_at, 'FIELD_VISIT', interaction_id, agent_id, NULL, NULL
    FROM (SELECT DISTINCT * FROM field_visits)
)
WHERE account_id IS NOT NULL AND touched_at IS NOT NULL
