-- Raw calls with their UTC time: the one instant, if there is exactly one, that the zone shows as event_at.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory' AND (length(name) <> 3
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
), readings AS (
    SELECT load_seq, event_at, name, timezone('UTC', timezone(name, event_at + shift)) - shift AS utc
    FROM calls JOIN zones ON name = calls.timezone, (VALUES (INTERVAL 2 DAYS), (-INTERVAL 2 DAYS)) AS near(shift)
), instants AS (
    SELECT load_seq, min(utc) AS event_at_utc FROM readings
    WHERE timezone(name, timezone('UTC', utc)) = event_at
    GROUP BY load_seq HAVING count(DISTINCT utc) = 1
)
SELECT * FROM calls LEFT JOIN instants USING (load_seq)
