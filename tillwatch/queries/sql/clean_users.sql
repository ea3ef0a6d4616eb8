-- The users with their fields cleaned.
-- uses: checked_users
SELECT source_file, record_no,
    user_id, full_name, document_id, email, phone, country, segment, registration_date
FROM checked_users
