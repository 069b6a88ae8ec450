-- Distinct calls with id reuse counts, the resolved borrower and the UTC time.
-- uses: distinct_calls
WITH reuse AS (
    SELECT call_id, count(*) AS call_id_rows, count(DISTINCT account_id) AS call_accounts,
        count(DISTINCT event_at) AS call_times, count(DISTINCT agent_id) AS call_agents,
        count(DISTINCT call_status) AS call_statuses
    FROM distinct_calls GROUP BY call_id
)
SELECT load_seq, call_id, account_id, coalesce(a.borrower_id, c.borrower_id) AS borrower_id, event_at, agent_id,
    campaign_id, direction, vendor_id, call_status, duration_sec, c.timezone,
    call_id_rows, call_accounts, call_times, call_agents, call_statuses,
    coalesce(call_id_rows > 1, false) AS call_id_conflict_flag,
    c.borrower_id AS raw_borrower_id,
    if(a.borrower_id IS NULL, 'raw_event_borrower', 'account_master') AS borrower_resolution_rule,
    coalesce(a.borrower_id <> c.borrower_id, false) AS borrower_id_mismatch_flag,
    a.borrower_id IS NULL AS account_missing_flag,
    c.timezone IS NOT NULL AS event_timezone_present_flag,
    event_at_utc
FROM distinct_calls c LEFT JOIN reuse USING (call_id) LEFT JOIN accounts a USING (account_id)
