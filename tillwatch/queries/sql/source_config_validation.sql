-- Each source list's verdict, from its active entry with the gravest fault and the least number.
SELECT config_name,
    count(*) FILTER (active) OVER same_list AS active_entries,
    ['incomplete', 'unknown_source', 'ok', 'no_active_source'][standing] AS verdict,
    if(standing <= 2, entry_no, NULL) AS failing_entry,
    if(standing = 1, missing, NULL) AS missing_fields
FROM (
    SELECT config_name, entry_no, active,
        concat_ws(',',
            if(source_name <> '', NULL, 'source_name'),
            if(source_path <> '', NULL, 'source_path'),
            if(file_format <> '', NULL, 'file_format'),
            if(target_table <> '', NULL, 'target_table')
        ) AS missing,
        CASE
            WHEN active IS NOT TRUE THEN 4
            WHEN missing <> '' THEN 1
            WHEN regexp_full_match(lower(source_name), '\s*(transactions|merchants|users)\s*')
                THEN 3
            ELSE 2
        END AS standing
    FROM source_configs
)
WINDOW same_list AS (PARTITION BY config_name)
QUALIFY row_number() OVER (same_list ORDER BY standing, entry_no) = 1
