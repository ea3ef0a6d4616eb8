-- Accepted amounts whose spelling suggests a misreading.
-- uses: accepted_transactions
SELECT kept.transaction_id, kept.currency, raw.amount AS raw_amount, kept.amount,
    CASE
        WHEN regexp_matches(raw.amount, ',[0-9]{1,2}[^0-9]*$') THEN 'decimal_comma'
        WHEN regexp_matches(raw.amount, '[0-9][eE][0-9]') THEN 'exponent'
        WHEN contains(regexp_extract(raw.amount, '^[^0-9]*'), '.') THEN 'leading_dot'
        WHEN contains(raw.amount, '(') THEN 'parentheses'
    END AS suspicion
FROM accepted_transactions kept
JOIN raw_transactions raw USING (source_file, record_no)
WHERE suspicion IS NOT NULL
