-- Each monthly indicator against its three previous months.
-- uses: kpi_table
SELECT now.month, now.metric, now.value, if(count(was.value) = 3, avg(was.value), NULL) AS baseline_mean,
    if(count(was.value) = 3, stddev_samp(was.value), NULL) AS baseline_stddev,
    if(count(DISTINCT was.value) > 1, (now.value - baseline_mean) / baseline_stddev, NULL) AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_alert
FROM kpi_table now LEFT JOIN kpi_table was
    ON was.metric = now.metric AND was.month < now.month AND was.month >= now.month - INTERVAL 3 MONTHS
GROUP BY now.month, now.metric, now.value
