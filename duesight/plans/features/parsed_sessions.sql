-- Session rows with their times parsed. Text is a time only if printing that time gives the text back.
WITH read AS (
    SELECT *, replace(trim(login_at, ' '), 'T', ' ') AS login_text,
        replace(trim(logout_at, ' '), 'T', ' ') AS logout_text,
        try_strptime(login_text, '%Y-%m-%d %H:%M:%S') AS login, try_strptime(logout_text, '%Y-%m-%d %H:%M:%S') AS logout
    FROM agent_sessions
)
SELECT * EXCLUDE (login_text, logout_text),
    if(login::TEXT = login_text AND logout::TEXT = logout_text AND logout > login,
        (epoch(logout) - epoch(login)) / 3600, NULL) AS hours
FROM read
