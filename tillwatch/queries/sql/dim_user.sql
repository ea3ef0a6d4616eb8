-- The user dimension, with each user's most used channel.
-- uses: silver_users, silver_transactions
SELECT user_id, full_name, document_id, email, phone, country, segment, registration_date,
    coalesce(channel, 'sin_canal') AS preferred_channel
FROM silver_users
LEFT JOIN (
    SELECT user_id, channel
    FROM silver_transactions
    GROUP BY user_id, channel
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, channel) = 1
) USING (user_id)
