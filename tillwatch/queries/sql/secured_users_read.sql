-- The silver users as each reader sees them.
-- uses: readers, silver_users
SELECT reader, user_id,
    if(in_engineering, full_name, '***MASKED***') AS full_name,
    if(in_engineering, document_id, '***MASKED***') AS document_id,
    if(in_engineering, email, '***MASKED***') AS email,
    if(in_engineering, phone, '***MASKED***') AS phone,
    country, segment, registration_date
FROM readers
JOIN silver_users ON in_engineering OR in_risk AND country IN ('PE', 'CO', 'MX', 'CL', 'AR')
