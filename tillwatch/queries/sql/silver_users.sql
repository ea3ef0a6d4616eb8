-- The trusted users.
-- uses: accepted_users
SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
    _source_name, _source_file, _record_hash
FROM accepted_users
