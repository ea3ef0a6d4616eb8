-- The channels in use.
-- uses: silver_transactions
SELECT DISTINCT channel,
    CASE channel
        WHEN 'web' THEN 'Canal Web' WHEN 'app' THEN 'Aplicacion movil' WHEN 'pos' THEN 'POS fisico'
    END AS channel_description
FROM silver_transactions
