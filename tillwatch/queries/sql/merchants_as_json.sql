-- Every checked record of the merchants with its non-null fields as a JSON object.
-- uses: checked_merchants
SELECT *,
    '{' || concat_ws(',',
        '"merchant_id":' || to_json(merchant_id),
        '"merchant_name":' || to_json(merchant_name),
        '"category":' || to_json(category),
        '"country":' || to_json(country),
        '"affiliation_date":' || to_json(affiliation_date),
        '"status":' || to_json(status),
        '"risk_level":' || to_json(risk_level),
        '"_source_name":' || to_json(_source_name),
        '"_source_file":' || to_json(_source_file),
        '"_record_hash":' || to_json(_record_hash)
    ) || '}' AS raw_record
FROM checked_merchants
