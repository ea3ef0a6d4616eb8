-- The days that have transactions.
-- uses: silver_transactions
SELECT date_id, year(date_id)::INT AS "year", quarter(date_id)::INT AS "quarter",
    month(date_id)::INT AS "month", monthname(date_id) AS month_name,
    week(date_id)::INT AS week_of_year, day(date_id)::INT AS "day",
    dayofweek(date_id)::INT + 1 AS day_of_week, dayname(date_id) AS day_name
FROM (SELECT DISTINCT transaction_date AS date_id FROM silver_transactions)
