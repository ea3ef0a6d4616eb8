-- Every raw record of the transactions, cleaned, with its first fault and its place among the
-- arrivals of its id.
SELECT *,
    CASE
        WHEN transaction_id IS NULL THEN 'transaction_id_null'
        WHEN NOT regexp_full_match(transaction_id, 'TXN-[0-9]{8}-[0-9]{5}')
            THEN 'invalid_transaction_id'
        WHEN user_id IS NULL THEN 'user_id_null'
        WHEN NOT regexp_full_match(user_id, 'USR-[0-9]{6}') THEN 'invalid_user_id'
        WHEN merchant_id IS NULL THEN 'merchant_id_null'
        WHEN NOT regexp_full_match(merchant_id, 'MCH-[0-9]{5}') THEN 'invalid_merchant_id'
        WHEN channel IS NULL THEN 'channel_null'
        WHEN channel NOT IN ('web', 'app', 'pos') THEN 'invalid_channel'
        WHEN transaction_type IS NULL THEN 'transaction_type_null'
        WHEN transaction_type NOT IN ('pago', 'reversa', 'retiro') THEN 'invalid_transaction_type'
        WHEN amount IS NULL THEN 'amount_null_or_invalid'
        WHEN amount <= 0 THEN 'amount_not_positive'
        WHEN currency IS NULL THEN 'currency_null'
        WHEN currency NOT IN ('PEN', 'USD', 'COP', 'MXN', 'CLP', 'ARS') THEN 'invalid_currency'
        WHEN transaction_date IS NULL THEN 'invalid_transaction_date'
        WHEN status IS NULL THEN 'status_null'
        WHEN status NOT IN ('aprobado', 'rechazado', 'pendiente') THEN 'invalid_status'
        WHEN transaction_type = 'reversa' AND reference_id IS NULL
            THEN 'reversal_without_reference_id'
    END AS rejection_reason,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file, record_no)
        AS arrival_no
FROM (
    SELECT source_file, record_no, landed_at,
        nullif(trim(transaction_id, ' '), '') AS transaction_id,
        nullif(trim(user_id, ' '), '') AS user_id,
        nullif(trim(merchant_id, ' '), '') AS merchant_id,
        lower(nullif(trim(channel, ' '), '')) AS channel,
        lower(nullif(trim(transaction_type, ' '), '')) AS transaction_type,
        try_cast(regexp_extract(regexp_replace(amount, '[^0-9.-]', '', 'g'),
            '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 2)) AS amount,
        upper(nullif(trim(currency, ' '), '')) AS currency,
        CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}')
            AND NOT regexp_matches(transaction_date, '^0000|/0000')
            THEN try_strptime(transaction_date, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE
        END AS transaction_date,
        lower(nullif(trim(status, ' '), '')) AS status,
        nullif(trim(reference_id, ' '), '') AS reference_id,
        'transactions' AS _source_name,
        source_file AS _source_file,
        sha256(concat_ws('||',
            raw.transaction_id, raw.user_id, raw.merchant_id, raw.channel, raw.transaction_type,
            raw.amount, raw.currency, raw.transaction_date, raw.status, raw.reference_id
        )) AS _record_hash
    FROM raw_transactions raw
)
