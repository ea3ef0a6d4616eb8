-- The days on which a valid profile brought an e-mail or phone that its user never had before.
-- uses: checked_users
SELECT user_id, landed_at::DATE AS changed_on,
    concat_ws(',', if(bool_or(new_email), 'email', NULL), if(bool_or(new_phone), 'phone', NULL))
        AS changed_fields
FROM (
    SELECT *,
        arrival_no = min(arrival_no) OVER (PARTITION BY user_id, email) AS new_email,
        arrival_no = min(arrival_no) OVER (PARTITION BY user_id, phone) AS new_phone
    FROM checked_users
    WHERE rejection_reason IS NULL
    QUALIFY arrival_no > min(arrival_no) OVER (PARTITION BY user_id)
)
WHERE new_email OR new_phone
GROUP BY ALL
