-- The rejected merchants.
-- uses: merchants_as_json
SELECT 'merchants' AS source_name, source_file, record_no, rejection_reason,
    landed_at AS processing_timestamp, raw_record
FROM merchants_as_json
WHERE rejection_reason IS NOT NULL
