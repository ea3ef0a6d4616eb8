-- Upserts end at the same candidates as a rebuild.
-- uses: gold_merchant_anomalies
SELECT * FROM gold_merchant_anomalies
