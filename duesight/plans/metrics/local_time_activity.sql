-- Calls per zone, local date and local hour.
-- uses: distinct_calls
SELECT timezone, event_at::DATE AS local_date, hour(event_at)::INT AS local_hour, count(*) AS call_count,
    count(*) FILTER (call_status = 'ANSWERED') AS answered_calls, answered_calls / call_count AS contact_rate,
    count(*) - count(event_at_utc) AS unconverted_calls,
    count(*) FILTER (event_at_utc::DATE <> event_at::DATE) AS other_utc_date_calls, min(event_at_utc) AS first_call_utc
FROM distinct_calls WHERE event_at IS NOT NULL GROUP BY timezone, local_date, local_hour
