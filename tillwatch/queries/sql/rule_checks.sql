-- Whether each first arrival passes each rule of its feed.
-- uses: checked_transactions, checked_merchants, checked_users
SELECT _source_name AS source_name, landed_at, rule_name, passes IS TRUE AS passed
FROM (SELECT * FROM checked_transactions WHERE arrival_no = 1), LATERAL (VALUES
    ('valid_transaction_id', regexp_full_match(transaction_id, 'TXN-[0-9]{8}-[0-9]{5}')),
    ('valid_user_id', regexp_full_match(user_id, 'USR-[0-9]{6}')),
    ('valid_merchant_id', regexp_full_match(merchant_id, 'MCH-[0-9]{5}')),
    ('valid_channel', channel IN ('web', 'app', 'pos')),
    ('valid_transaction_type', transaction_type IN ('pago', 'reversa', 'retiro')),
    ('valid_amount', amount > 0),
    ('valid_currency', currency IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS')),
    ('valid_transaction_date', transaction_date IS NOT NULL),
    ('valid_status', status IN ('aprobado', 'rechazado', 'pendiente')),
    ('valid_reversal_reference',
        transaction_type IS DISTINCT FROM 'reversa' OR reference_id IS NOT NULL)
) AS rules (rule_name, passes)
UNION ALL
SELECT _source_name AS source_name, landed_at, rule_name, passes IS TRUE AS passed
FROM (SELECT * FROM checked_merchants WHERE arrival_no = 1), LATERAL (VALUES
    ('valid_merchant_id', regexp_full_match(merchant_id, 'MCH-[0-9]{5}')),
    ('valid_merchant_name', merchant_name IS NOT NULL),
    ('valid_category', category IN ('retail', 'restaurante', 'farmacia', 'supermercado',
        'tecnologia', 'transporte', 'educacion', 'salud', 'entretenimiento', 'moda')),
    ('valid_country', country IN ('PE', 'CO', 'MX', 'CL', 'AR')),
    ('valid_affiliation_date', affiliation_date IS NOT NULL),
    ('valid_merchant_status', status IN ('activo', 'inactivo', 'suspendido')),
    ('valid_risk_level', risk_level IS NULL OR risk_level IN ('bajo', 'medio', 'alto'))
) AS rules (rule_name, passes)
UNION ALL
SELECT _source_name AS source_name, landed_at, rule_name, passes IS TRUE AS passed
FROM (SELECT * FROM checked_users WHERE arrival_no = 1), LATERAL (VALUES
    ('valid_user_id', regexp_full_match(user_id, 'USR-[0-9]{6}')),
    ('valid_full_name', full_name IS NOT NULL),
    ('valid_document_id', document_id IS NOT NULL),
    ('valid_email', regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')),
    ('valid_phone', regexp_full_match(phone, '[+][0-9]{8,15}')),
    ('valid_country', country IN ('PE', 'CO', 'MX', 'CL', 'AR')),
    ('valid_segment', segment IS NULL OR segment IN ('premium', 'estandar', 'nuevo')),
    ('valid_registration_date', registration_date IS NOT NULL)
) AS rules (rule_name, passes)
