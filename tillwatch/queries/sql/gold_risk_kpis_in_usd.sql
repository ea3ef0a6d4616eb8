-- The risk KPIs, scored by their mean amount in dollars at the last quote up to their day.
-- uses: gold_risk_kpis
SELECT * EXCLUDE (millionths, cents, factor_points, score_points),
    factor_points / 10000 AS amount_risk_factor,
    score_points / 10000 AS risk_score,
    CASE WHEN score_points >= 7000 THEN 'alto' WHEN score_points >= 4000 THEN 'medio' ELSE 'bajo'
    END AS calculated_risk_level,
    CASE
        WHEN reversal_rate >= 0.3 THEN 'high_reversal_rate'
        WHEN score_points >= 7000 THEN 'high_risk_score'
        WHEN avg_amount_usd >= 1000 AND rejected_rate >= 0.2 THEN 'high_amount_and_rejected_rate'
        ELSE 'normal'
    END AS anomaly_reason
FROM (
    SELECT k.* EXCLUDE (amount_risk_factor, risk_score, calculated_risk_level),
        k.calculated_risk_level AS local_risk_level,
        if(k.currency = 'USD', 1, q.rate)::DECIMAL(18, 6) AS units_per_usd,
        (units_per_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths,
        (total_amount * 100)::HUGEINT AS cents,
        ((2000000 * cents + millionths) // (2 * millionths))::DECIMAL(34, 0) * 0.01
            AS total_amount_usd,
        ((2000000 * cents + millionths * transaction_count) // (2 * millionths * transaction_count))
            ::DECIMAL(34, 0) * 0.01 AS avg_amount_usd,
        CASE WHEN avg_amount_usd >= 1000 THEN 10000 WHEN avg_amount_usd >= 500 THEN 5000 ELSE 0
        END AS factor_points,
        (5 * round(reversal_rate * 10000)::INT + 3 * round(rejected_rate * 10000)::INT
            + 2 * factor_points + 5) // 10 AS score_points
    FROM gold_risk_kpis k
    ASOF LEFT JOIN (
        SELECT upper(trim(currency, ' ')) AS code, rate_date,
            first(units_per_usd ORDER BY published_at DESC, units_per_usd DESC) AS rate
        FROM exchange_rates
        WHERE units_per_usd > 0
        GROUP BY ALL
    ) q ON q.code = k.currency AND k.transaction_date >= q.rate_date
)
