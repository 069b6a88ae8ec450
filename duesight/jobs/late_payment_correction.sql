-- Each month's recovery as known at its end, at its close and in the end, picking winners anew each time.
-- uses: ranked_payments
WITH months AS (
    SELECT date_trunc('month', event_at)::DATE AS month, month + INTERVAL 1 MONTH AS ends,
        ends + INTERVAL 30 DAYS AS closes, ingestion_at
    FROM payments WHERE event_at IS NOT NULL
), arrivals AS (
    SELECT month, ends, closes, count(*) FILTER (ingestion_at >= ends AND ingestion_at < closes) AS late_rows,
        count(*) FILTER (ingestion_at >= closes) AS too_late_rows
    FROM months GROUP BY month, ends, closes
), winners AS (
    SELECT month, cutoff, if(is_valid_recovery AND date_trunc('month', event_at) = month, amount, 0) AS amount
    FROM (SELECT month, unnest([ends, closes, 'infinity'::TIMESTAMP]) AS cutoff FROM arrivals)
    JOIN ranked_payments ON ingestion_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY month, cutoff, payment_id ORDER BY place) = 1
)
SELECT month, coalesce(sum(amount) FILTER (cutoff = ends), 0) AS first_reported,
    coalesce(sum(amount) FILTER (cutoff = closes), 0) AS corrected, corrected - first_reported AS correction,
    sum(amount) FILTER (cutoff > closes) - corrected AS left_for_backfill, late_rows, too_late_rows
FROM arrivals JOIN winners USING (month) GROUP BY month, late_rows, too_late_rows
