-- The latest distinct profile of each borrower, with its conflict flags.
-- uses: distinct_borrowers
WITH flags AS (
    SELECT borrower_id,
        greatest(count(DISTINCT name), count(DISTINCT phone), count(DISTINCT email), count(DISTINCT city),
            count(DISTINCT state)) > 1 AS borrower_profile_conflict_flag,
        count(*) > 1 AS identity_conflict_flag
    FROM borrowers GROUP BY borrower_id
)
SELECT borrower_id, name, phone, email, city, created_at, updated_at, state, borrower_profile_conflict_flag,
    identity_conflict_flag, 'latest_updated_at_after_exact_dedup' AS profile_snapshot_rule
FROM distinct_borrowers JOIN flags USING (borrower_id)
QUALIFY row_number() OVER (PARTITION BY borrower_id ORDER BY updated_at DESC NULLS LAST, load_seq DESC) = 1
