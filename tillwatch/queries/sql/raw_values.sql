-- Every field of every raw record, one per row.
SELECT 'transactions' AS source_name, source_file, record_no, field_name, original_value
FROM raw_transactions UNPIVOT INCLUDE NULLS (
    original_value FOR field_name IN (COLUMNS(* EXCLUDE (source_file, record_no, landed_at)))
)
UNION ALL
SELECT 'merchants' AS source_name, source_file, record_no, field_name, original_value
FROM raw_merchants UNPIVOT INCLUDE NULLS (
    original_value FOR field_name IN (COLUMNS(* EXCLUDE (source_file, record_no, landed_at)))
)
UNION ALL
SELECT 'users' AS source_name, source_file, record_no, field_name, original_value
FROM raw_users UNPIVOT INCLUDE NULLS (
    original_value FOR field_name IN (COLUMNS(* EXCLUDE (source_file, record_no, landed_at)))
)
