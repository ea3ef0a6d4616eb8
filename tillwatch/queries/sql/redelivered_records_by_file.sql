-- Each file's records by where they were first seen.
-- uses: checked_records
SELECT source_name, source_file,
    count(*) AS record_count,
    count(*) FILTER (copy_no = 1) AS new_records,
    count(*) FILTER (copy_no > 1 AND original_file = source_file) AS repeated_in_file,
    count(*) FILTER (original_file <> source_file) AS seen_elsewhere,
    min(copy_no) > 1 AS is_redelivery
FROM (
    SELECT *, row_number() OVER same AS copy_no, first_value(source_file) OVER same AS original_file
    FROM checked_records
    WINDOW same AS (
        PARTITION BY source_name, _record_hash ORDER BY landed_at, source_file, record_no
    )
)
GROUP BY ALL
