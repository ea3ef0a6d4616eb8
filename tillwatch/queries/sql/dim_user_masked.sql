-- The user dimension without personal data.
-- uses: dim_user
SELECT * REPLACE (
    '***MASKED***' AS full_name,
    '***MASKED***' AS document_id,
    '***MASKED***' AS email,
    '***MASKED***' AS phone
)
FROM dim_user
