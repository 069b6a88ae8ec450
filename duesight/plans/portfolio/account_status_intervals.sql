-- Status events as validity intervals.
SELECT account_id, event_at AS valid_from, lead(event_at) OVER (PARTITION BY account_id ORDER BY event_at) AS valid_to,
    status, recorded_at, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM account_status_history WHERE account_id IS NOT NULL AND status IS NOT NULL AND event_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, event_at ORDER BY recorded_at DESC NULLS LAST, status DESC) = 1
)
