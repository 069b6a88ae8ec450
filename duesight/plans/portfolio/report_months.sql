-- The calendar months that raw payments span.
SELECT unnest(generate_series(date_trunc('month', min(event_at)), max(event_at), INTERVAL 1 MONTH))::DATE AS month
FROM payments
