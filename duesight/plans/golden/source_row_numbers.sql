-- Each row's position in its source, and that of the first row equal to it.
-- uses: core_records
SELECT dataset, load_seq, source_row_number,
    min(source_row_number) OVER (PARTITION BY dataset, content) AS first_row_number,
    first_row_number < source_row_number AS exact_duplicate_flag
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY load_seq) AS source_row_number
    FROM core_records WHERE dataset <> 'accounts'
)
