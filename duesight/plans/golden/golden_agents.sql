-- The latest profile of each agent, with its conflict and employee code flags.
WITH flags AS (
    SELECT agent_id,
        greatest(count(DISTINCT employee_code), count(DISTINCT agent_name), count(DISTINCT vendor_id),
            count(DISTINCT team), count(DISTINCT status), count(DISTINCT joined_at)) > 1 AS conflict
    FROM agents GROUP BY agent_id
)
SELECT agent_id, employee_code, agent_name, vendor_id, team, status, joined_at, updated_at,
    conflict AS agent_profile_conflict_flag, code_rows > 1 AS employee_code_not_unique_global_flag,
    'latest_updated_at_after_retaining_agent_id' AS profile_snapshot_rule
FROM (SELECT *, count(*) OVER (PARTITION BY employee_code) AS code_rows FROM agents) JOIN flags USING (agent_id)
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY updated_at DESC NULLS LAST, load_seq DESC) = 1
