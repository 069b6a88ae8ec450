-- Usable session records and their lengths.
-- uses: parsed_sessions
SELECT count(*) AS total_sessions, count(hours) AS valid_sessions, count(*) - count(hours) AS invalid_sessions,
    avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM parsed_sessions
