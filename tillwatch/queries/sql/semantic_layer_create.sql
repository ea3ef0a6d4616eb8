-- The size of each object of the star schema.
-- uses: dim_merchant, dim_user, dim_channel, dim_date, fact_transactions
-- uses: mv_risk_by_merchant_channel, mv_daily_reversal_rate
SELECT 'dim_merchant' AS object_name, count(*) AS row_count FROM dim_merchant
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'mv_risk_by_merchant_channel', count(*) FROM mv_risk_by_merchant_channel
UNION ALL SELECT 'mv_daily_reversal_rate', count(*) FROM mv_daily_reversal_rate
