-- Every checked record of the users with its non-null fields as a JSON object.
-- uses: checked_users
SELECT *,
    '{' || concat_ws(',',
        '"user_id":' || to_json(user_id),
        '"full_name":' || to_json(full_name),
        '"document_id":' || to_json(document_id),
        '"email":' || to_json(email),
        '"phone":' || to_json(phone),
        '"country":' || to_json(country),
        '"segment":' || to_json(segment),
        '"registration_date":' || to_json(registration_date),
        '"_source_name":' || to_json(_source_name),
        '"_source_file":' || to_json(_source_file),
        '"_record_hash":' || to_json(_record_hash)
    ) || '}' AS raw_record
FROM checked_users
