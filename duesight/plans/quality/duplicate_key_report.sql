-- Repeated ids, split into versions and copies.
-- uses: core_records
SELECT dataset, record_id, count(*) AS raw_rows, count(DISTINCT content) AS versions,
    raw_rows - versions AS exact_copies, versions > 1 AS is_conflict
FROM core_records GROUP BY dataset, record_id HAVING count(*) > 1
