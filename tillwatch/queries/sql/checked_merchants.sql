-- Every raw record of the merchants, cleaned, with its first fault and its place among the
-- arrivals of its id.
SELECT *,
    CASE
        WHEN merchant_id IS NULL THEN 'merchant_id_null'
        WHEN NOT regexp_full_match(merchant_id, 'MCH-[0-9]{5}') THEN 'invalid_merchant_id'
        WHEN merchant_name IS NULL THEN 'merchant_name_null'
        WHEN category IS NULL THEN 'category_null'
        WHEN category NOT IN ('retail', 'restaurante', 'farmacia', 'supermercado', 'tecnologia',
            'transporte', 'educacion', 'salud', 'entretenimiento', 'moda')
            THEN 'invalid_category'
        WHEN country IS NULL THEN 'country_null'
        WHEN country NOT IN ('PE', 'CO', 'MX', 'CL', 'AR') THEN 'invalid_country'
        WHEN affiliation_date IS NULL THEN 'invalid_affiliation_date'
        WHEN status IS NULL THEN 'status_null'
        WHEN status NOT IN ('activo', 'inactivo', 'suspendido') THEN 'invalid_status'
        WHEN risk_level NOT IN ('bajo', 'medio', 'alto') THEN 'invalid_risk_level'
    END AS rejection_reason,
    row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at, source_file, record_no)
        AS arrival_no
FROM (
    SELECT source_file, record_no, landed_at,
        nullif(trim(merchant_id, ' '), '') AS merchant_id,
        nullif(trim(merchant_name, ' '), '') AS merchant_name,
        lower(nullif(trim(category, ' '), '')) AS category,
        upper(nullif(trim(country, ' '), '')) AS country,
        CASE WHEN regexp_full_match(affiliation_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}')
            AND NOT regexp_matches(affiliation_date, '^0000|/0000')
            THEN try_strptime(affiliation_date, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE
        END AS affiliation_date,
        lower(nullif(trim(status, ' '), '')) AS status,
        lower(nullif(trim(risk_level, ' '), '')) AS risk_level,
        'merchants' AS _source_name,
        source_file AS _source_file,
        sha256(concat_ws('||',
            raw.merchant_id, raw.merchant_name, raw.category, raw.country, raw.affiliation_date,
            raw.status, raw.risk_level
        )) AS _record_hash
    FROM raw_merchants raw
)
