-- Rings of accounts, found by flooding labels from users to their values and back.
-- uses: silver_users, silver_transactions
WITH RECURSIVE holdings AS (
    SELECT user_id, unnest(['d' || document_id, 'e' || email, 'p' || phone]) AS held
    FROM silver_users
), steps AS (
    SELECT user_id AS here, held AS there FROM holdings
    UNION ALL
    SELECT held, user_id FROM holdings
), reached AS (
    -- The least user of a ring is the least holder of each of its values.
    SELECT user_id AS seed, user_id AS node
    FROM (SELECT min(user_id) AS user_id FROM holdings GROUP BY held)
    GROUP BY user_id
    HAVING count(*) = 3
    UNION
    SELECT seed, there FROM reached JOIN steps ON here = node
)
SELECT user_id, group_id,
    count(*) OVER ring AS group_size,
    coalesce(sum(transactions) OVER ring, 0)::BIGINT AS group_transactions,
    coalesce(sum(reversals) OVER ring, 0)::BIGINT AS group_reversals,
    ((20000 * group_reversals + group_transactions) // nullif(2 * group_transactions, 0)) / 10000
        AS group_reversal_rate
FROM silver_users
JOIN (SELECT node AS user_id, min(seed) AS group_id FROM reached GROUP BY node) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS transactions,
        count(*) FILTER (transaction_type = 'reversa') AS reversals
    FROM silver_transactions
    GROUP BY user_id
) USING (user_id)
WINDOW ring AS (PARTITION BY group_id)
