-- Monthly calls made inside one of their agent's sessions.
-- uses: distinct_calls, agent_session_hours
SELECT date_trunc('month', event_at_utc)::DATE AS month, count(*) AS agent_calls,
    count(*) FILTER (logged_in) AS calls_in_session, calls_in_session / agent_calls AS coverage
FROM (
    SELECT event_at_utc, EXISTS (SELECT 1 FROM agent_session_hours s
        WHERE s.agent_id = c.agent_id AND login_at <= event_at_utc AND event_at_utc < logout_at) AS logged_in
    FROM distinct_calls c WHERE agent_id IS NOT NULL AND event_at_utc IS NOT NULL
)
GROUP BY month
