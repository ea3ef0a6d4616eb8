-- Each reversal's chain, walked one link at a time.
-- uses: silver_transactions
WITH RECURSIVE walk AS (
    SELECT transaction_id, reference_id AS next_id, [transaction_id] AS visited
    FROM silver_transactions
    WHERE transaction_type = 'reversa'
    UNION ALL
    SELECT walk.transaction_id, step.reference_id, list_append(visited, step.transaction_id)
    FROM walk
    JOIN silver_transactions step ON step.transaction_id = next_id
    WHERE step.transaction_type = 'reversa' AND NOT list_contains(visited, next_id)
)
SELECT walk.transaction_id,
    CASE
        WHEN list_contains(visited, next_id) THEN 'loop'
        WHEN root.transaction_id IS NULL THEN 'dangling'
        ELSE 'resolved'
    END AS outcome,
    root.transaction_id AS root_id,
    root.amount AS root_amount,
    if(root_id IS NULL, NULL, len(visited))::INT AS depth
FROM walk
LEFT JOIN silver_transactions root
    ON root.transaction_id = next_id AND root.transaction_type <> 'reversa'
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY walk.transaction_id)
