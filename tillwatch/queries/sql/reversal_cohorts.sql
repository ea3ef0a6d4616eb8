-- The share of each week's payments reversed within so many days, rounded half up.
-- uses: payments_with_refunds
SELECT week_start, channel, n AS payment_count,
    ((20000 * in_a_day + n) // (2 * n)) / 10000 AS reversed_within_1d,
    ((20000 * in_a_week + n) // (2 * n)) / 10000 AS reversed_within_7d,
    ((20000 * in_a_month + n) // (2 * n)) / 10000 AS reversed_within_30d,
    ((20000 * ever + n) // (2 * n)) / 10000 AS reversed_so_far,
    CASE
        WHEN last_landing > week_start + 6 + 30 THEN 30
        WHEN last_landing > week_start + 6 + 7 THEN 7
        WHEN last_landing > week_start + 6 + 1 THEN 1
    END AS final_through_days
FROM (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start, channel,
        count(*) AS n,
        count(*) FILTER (days_to_reversal <= 1) AS in_a_day,
        count(*) FILTER (days_to_reversal <= 7) AS in_a_week,
        count(*) FILTER (days_to_reversal <= 30) AS in_a_month,
        count(days_to_reversal) AS ever
    FROM payments_with_refunds
    GROUP BY ALL
), (SELECT max(landed_at)::DATE AS last_landing FROM payments_with_refunds)
