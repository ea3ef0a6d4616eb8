-- Every raw record of the users, cleaned, with its first fault and its place among the arrivals of
-- its id.
SELECT *,
    CASE
        WHEN user_id IS NULL THEN 'user_id_null'
        WHEN NOT regexp_full_match(user_id, 'USR-[0-9]{6}') THEN 'invalid_user_id'
        WHEN full_name IS NULL THEN 'full_name_null'
        WHEN document_id IS NULL THEN 'document_id_null'
        WHEN email IS NULL THEN 'email_null'
        WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')
            THEN 'invalid_email'
        WHEN phone IS NULL THEN 'phone_null'
        WHEN NOT regexp_full_match(phone, '[+][0-9]{8,15}') THEN 'invalid_phone'
        WHEN country IS NULL THEN 'country_null'
        WHEN country NOT IN ('PE', 'CO', 'MX', 'CL', 'AR') THEN 'invalid_country'
        WHEN segment NOT IN ('premium', 'estandar', 'nuevo') THEN 'invalid_segment'
        WHEN registration_date IS NULL THEN 'invalid_registration_date'
    END AS rejection_reason,
    row_number() OVER (PARTITION BY user_id ORDER BY landed_at, source_file, record_no)
        AS arrival_no
FROM (
    SELECT source_file, record_no, landed_at,
        nullif(trim(user_id, ' '), '') AS user_id,
        nullif(trim(full_name, ' '), '') AS full_name,
        nullif(trim(document_id, ' '), '') AS document_id,
        lower(nullif(trim(email, ' '), '')) AS email,
        nullif(trim(phone, ' '), '') AS phone,
        upper(nullif(trim(country, ' '), '')) AS country,
        lower(nullif(trim(segment, ' '), '')) AS segment,
        CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}')
            AND NOT regexp_matches(registration_date, '^0000|/0000')
            THEN try_strptime(registration_date, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE
        END AS registration_date,
        'users' AS _source_name,
        source_file AS _source_file,
        sha256(concat_ws('||',
            raw.user_id, raw.full_name, raw.document_id, raw.email, raw.phone, raw.country,
            raw.segment, raw.registration_date
        )) AS _record_hash
    FROM raw_users raw
)
