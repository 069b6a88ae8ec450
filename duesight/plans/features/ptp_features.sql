-- Promise history per account before 2026-09-01.
-- uses: collection_features
SELECT account_id, count(created_at) AS ptps_created, count(*) FILTER (status = 'KEPT') AS kept_ptps,
    count(*) FILTER (status = 'BROKEN') AS broken_ptps, ptps_created / nullif(attempt_count, 0) AS ptp_rate,
    kept_ptps / nullif(kept_ptps + broken_ptps, 0) AS ptp_kept_rate
FROM collection_features
LEFT JOIN (SELECT DISTINCT * FROM promises_to_pay WHERE created_at < '2026-09-01') USING (account_id)
GROUP BY account_id, attempt_count
