-- Each threshold and minimum volume against whether the merchant's next week was bad.
-- uses: gold_risk_kpis, silver_transactions
SELECT threshold_percent::INT AS threshold_percent, min_transactions,
    count(*) FILTER (flagged AND bad) AS true_positives,
    count(*) FILTER (flagged AND NOT bad) AS false_positives,
    count(*) FILTER (NOT flagged AND bad) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT bad) AS true_negatives,
    ((20000 * true_positives + count_if(flagged)) // nullif(2 * count_if(flagged), 0)) / 10000
        AS alert_precision,
    ((20000 * true_positives + count_if(bad)) // nullif(2 * count_if(bad), 0)) / 10000
        AS alert_recall
FROM (
    SELECT *,
        round(reversal_rate * 10000) >= threshold_percent * 100
            AND transaction_count >= min_transactions AS flagged
    FROM (
        SELECT k.transaction_date, k.merchant_id, k.channel, k.currency, k.reversal_rate,
            k.transaction_count,
            10 * count(*) FILTER (t.transaction_type = 'reversa') >= 3 * count(*) AS bad
        FROM gold_risk_kpis k
        JOIN silver_transactions t ON t.merchant_id = k.merchant_id
            AND t.transaction_date BETWEEN k.transaction_date + 1 AND k.transaction_date + 7
        GROUP BY ALL
    ), range(10, 101, 10) a (threshold_percent), unnest([1, 2, 5, 10, 20]) b (min_transactions)
)
GROUP BY threshold_percent, min_transactions
