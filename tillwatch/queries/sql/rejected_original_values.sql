-- The delivered value behind each rejection.
-- uses: checked_records, raw_values
SELECT source_name, source_file, record_no, rejection_reason, field_name, original_value
FROM (
    SELECT *,
        CASE
            WHEN starts_with(rejection_reason, 'amount') THEN 'amount'
            WHEN starts_with(rejection_reason, 'reversal') THEN 'reference_id'
            ELSE regexp_replace(rejection_reason, '^invalid_|_null$', '')
        END AS field_name
    FROM checked_records
)
JOIN raw_values USING (source_name, source_file, record_no, field_name)
