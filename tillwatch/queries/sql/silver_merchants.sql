-- The trusted merchants.
-- uses: accepted_merchants
SELECT merchant_id, merchant_name, category, country, affiliation_date, status, risk_level,
    _source_name, _source_file, _record_hash
FROM accepted_merchants
