-- The rejected users.
-- uses: users_as_json
SELECT 'users' AS source_name, source_file, record_no, rejection_reason,
    landed_at AS processing_timestamp, raw_record
FROM users_as_json
WHERE rejection_reason IS NOT NULL
