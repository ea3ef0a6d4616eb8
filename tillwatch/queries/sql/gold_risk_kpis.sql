-- Daily risk KPIs per merchant, channel and currency.
-- uses: grouped_transactions
SELECT transaction_date, merchant_id, merchant_name, category, country, channel, currency,
    transaction_count, payment_count, reversal_count, withdrawal_count, approved_count,
    rejected_count, pending_count, total_amount, avg_amount, reversal_rate, rejected_rate,
    factor_points / 10000 AS amount_risk_factor,
    score_points / 10000 AS risk_score,
    CASE WHEN score_points >= 7000 THEN 'alto' WHEN score_points >= 4000 THEN 'medio' ELSE 'bajo'
    END AS calculated_risk_level
FROM (
    SELECT *,
        CASE WHEN avg_amount >= 1000 THEN 10000 WHEN avg_amount >= 500 THEN 5000 ELSE 0
        END AS factor_points,
        (5 * reversal_points + 3 * rejected_points + 2 * factor_points + 5) // 10 AS score_points
    FROM grouped_transactions
    WHERE grain = 'merchant'
)
