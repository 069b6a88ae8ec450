-- The first of each group of equal call rows.
-- uses: calls_in_utc
SELECT * FROM calls_in_utc
QUALIFY row_number() OVER (
    PARTITION BY call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction, vendor_id,
        call_status, duration_sec, timezone
    ORDER BY load_seq) = 1
