-- Merged deliveries equal a full rebuild.
-- uses: golden_borrowers
SELECT * EXCLUDE (profile_snapshot_rule) FROM golden_borrowers JOIN (
    SELECT borrower_id,
        1 + (max(ingestion_at) >= '2026-07-01')::INT + (max(ingestion_at) >= '2026-08-01')::INT AS last_delivery
    FROM borrowers GROUP BY borrower_id
) USING (borrower_id)
