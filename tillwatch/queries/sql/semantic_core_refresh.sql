-- The sizes of the dimensions and the fact.
-- uses: semantic_layer_create
SELECT object_name, row_count AS records
FROM semantic_layer_create
WHERE NOT starts_with(object_name, 'mv_')
