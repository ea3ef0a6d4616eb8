-- Each valid arrival of a merchant that differs from the valid one before it.
-- uses: checked_merchants
SELECT merchant_id, (row_number() OVER in_order)::INT AS version_no,
    merchant_name, category, country, affiliation_date, status, risk_level,
    landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to, changed_fields
FROM (
    SELECT *,
        CASE WHEN lag(arrival_no) OVER in_order IS NOT NULL THEN concat_ws(',',
            if(merchant_name <> lag(merchant_name) OVER in_order, 'merchant_name', NULL),
            if(category <> lag(category) OVER in_order, 'category', NULL),
            if(country <> lag(country) OVER in_order, 'country', NULL),
            if(affiliation_date <> lag(affiliation_date) OVER in_order, 'affiliation_date', NULL),
            if(status <> lag(status) OVER in_order, 'status', NULL),
            if(risk_level IS DISTINCT FROM lag(risk_level) OVER in_order, 'risk_level', NULL)
        ) END AS changed_fields
    FROM checked_merchants
    WHERE rejection_reason IS NULL
    WINDOW in_order AS (PARTITION BY merchant_id ORDER BY arrival_no)
)
WHERE changed_fields IS DISTINCT FROM ''
WINDOW in_order AS (PARTITION BY merchant_id ORDER BY arrival_no)
