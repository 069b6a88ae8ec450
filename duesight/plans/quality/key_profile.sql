-- Rows, distinct ids and null ids per core feed.
-- uses: core_records
SELECT entity, count(dataset) AS raw_rows, count(DISTINCT record_id) AS unique_ids,
    count(dataset) - count(record_id) AS null_ids
FROM (VALUES ('borrowers'), ('accounts'), ('agents'), ('calls'), ('payments')) AS entities(entity)
LEFT JOIN core_records ON dataset = entity
GROUP BY entity
