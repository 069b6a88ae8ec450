-- Distinct sessions of positive length.
-- uses: parsed_sessions
SELECT session_id, agent_id, login AS login_at, logout AS logout_at, hours AS session_hours
FROM (SELECT DISTINCT * FROM parsed_sessions) WHERE hours IS NOT NULL
