-- Time range, missing times and recording lag per event feed.
-- uses: calls_in_utc
WITH clocks(feed, happened, recorded) AS (
    SELECT 'calls', event_at_utc, ingestion_at FROM calls_in_utc
    UNION ALL SELECT 'payments', event_at, ingestion_at FROM payments
    UNION ALL SELECT 'account_status_history', event_at, recorded_at FROM account_status_history
)
SELECT dataset, count(feed) AS raw_rows, count(feed) - count(happened) AS missing_event_times,
    count(feed) - count(recorded) AS missing_recording_times, min(happened) AS first_event_at,
    max(happened) AS last_event_at, count(*) FILTER (lag < 0) AS recorded_early, min(lag) AS min_lag_hours,
    median(lag) AS median_lag_hours, max(lag) AS max_lag_hours
FROM (VALUES ('calls'), ('payments'), ('account_status_history')) AS datasets(dataset)
LEFT JOIN (SELECT *, (epoch_us(recorded) - epoch_us(happened)) / 3600e6 AS lag FROM clocks) ON feed = dataset
GROUP BY dataset
