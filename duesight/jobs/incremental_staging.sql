-- What four successive runs load from each feed.
WITH arrivals(dataset, own_time, ingestion_at) AS (
    SELECT 'borrowers', updated_at, ingestion_at FROM borrowers
    UNION ALL SELECT 'agents', updated_at, ingestion_at FROM agents
    UNION ALL SELECT 'calls', event_at, ingestion_at FROM calls
    UNION ALL SELECT 'payments', event_at, ingestion_at FROM payments
), taken AS (
    SELECT *, 1 + (ingestion_at >= '2026-07-01')::INT + (ingestion_at >= '2026-08-01')::INT AS run FROM arrivals
), marks AS (
    SELECT g.dataset, run_number, count(*) FILTER (run = run_number) AS rows_loaded, count(run) AS staged_rows,
        max(ingestion_at) AS high_water_mark, max(ingestion_at) FILTER (run < run_number) AS previous_mark
    FROM (SELECT dataset, unnest([1, 2, 3, 4]) AS run_number
        FROM (VALUES ('borrowers'), ('agents'), ('calls'), ('payments')) AS datasets(dataset)) g
    LEFT JOIN taken t ON t.dataset = g.dataset AND run <= run_number GROUP BY g.dataset, run_number
)
SELECT * EXCLUDE (previous_mark), (SELECT count(*) FROM taken t
    WHERE t.dataset = m.dataset AND run = run_number AND own_time <= previous_mark) AS late_rows
FROM marks m
