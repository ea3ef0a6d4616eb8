-- What each reader sees of the cleaned users under each row filter.
-- uses: readers, clean_users
SELECT reader, policy,
    CASE
        WHEN in_engineering OR policy = 'open' AND (in_risk OR in_audit) THEN all_rows
        WHEN in_risk THEN operating_rows
        ELSE 0
    END AS visible_rows,
    all_rows - visible_rows AS hidden_rows,
    in_engineering AS sees_personal_data
FROM (
    SELECT *, unnest(['by_country', 'open']) AS policy,
        (SELECT count(*) FROM clean_users) AS all_rows,
        (SELECT count(*) FROM clean_users WHERE country IN ('PE', 'CO', 'MX', 'CL', 'AR'))
            AS operating_rows
    FROM readers
)
