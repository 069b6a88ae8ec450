-- Three daily indicators against their previous 28 days.
-- uses: ranked_payments, valid_recoveries, distinct_calls
WITH figures(day, metric, value) AS (
    SELECT paid_at::DATE, 'successful_recovery', sum(amount)::DOUBLE FROM valid_recoveries GROUP BY 1
    UNION ALL SELECT event_at_utc::DATE, 'contact_rate', count(*) FILTER (call_status = 'ANSWERED') / count(*)
    FROM distinct_calls GROUP BY 1
    UNION ALL SELECT event_at::DATE, 'duplicate_payment_rate', count(*) FILTER (place > 1) / count(*)
    FROM ranked_payments GROUP BY 1
), days AS (
    SELECT unnest(generate_series(min(event_at)::DATE, max(event_at), INTERVAL 1 DAY))::DATE AS day FROM payments
), series AS (
    SELECT day, metric, if(metric = 'successful_recovery', coalesce(value, 0), value) AS value
    FROM (SELECT day, unnest(['successful_recovery', 'contact_rate', 'duplicate_payment_rate']) AS metric FROM days)
    LEFT JOIN figures USING (day, metric)
)
SELECT now.day, now.metric, now.value, if(count(was.value) >= 7, avg(was.value), NULL) AS baseline_mean,
    if(count(was.value) >= 7, stddev_samp(was.value), NULL) AS baseline_stddev,
    if(count(DISTINCT was.value) > 1, (now.value - baseline_mean) / baseline_stddev, NULL) AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_alert
FROM series now LEFT JOIN series was ON was.metric = now.metric AND was.day BETWEEN now.day - 28 AND now.day - 1
GROUP BY now.day, now.metric, now.value
