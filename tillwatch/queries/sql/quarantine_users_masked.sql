-- The rejected users without personal data.
-- uses: checked_users
SELECT source_file, record_no, rejection_reason,
    '{' || concat_ws(',',
        '"user_id":' || to_json(user_id),
        '"full_name":"***MASKED***"',
        '"document_id":"***MASKED***"',
        '"email":"***MASKED***"',
        '"phone":"***MASKED***"',
        '"country":' || to_json(country),
        '"segment":' || to_json(segment),
        '"registration_date":' || to_json(registration_date)
    ) || '}' AS masked_record
FROM checked_users
WHERE rejection_reason IS NOT NULL
