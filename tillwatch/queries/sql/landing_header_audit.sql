-- Delimited files whose first line with content does not name the declared fields in order.
SELECT source_file,
    CASE
        WHEN list_has_all(found, declared) THEN 'reordered_columns'
        WHEN list_has_any(found, declared) THEN 'missing_columns'
        ELSE 'no_header'
    END AS problem,
    array_to_string(
        list_filter(declared, lambda field, place: field IS DISTINCT FROM found[place]), ','
    ) AS misplaced_fields
FROM (
    SELECT source_file, string_split(fields, ' ') AS declared,
        regexp_extract(ltrim(file_text, chr(65279)), '[^ \r\n][^\r\n]*') AS first_line,
        [trim(field, ' "') FOR field IN string_split(lower(first_line), separator)] AS found
    FROM landing_files
    JOIN (VALUES
        ('transactions', ',', 'transaction_id user_id merchant_id channel transaction_type'
            || ' amount currency transaction_date status reference_id'),
        ('users', '|', 'user_id full_name document_id email phone country segment'
            || ' registration_date')
    ) layouts(folder, separator, fields) ON folder = split_part(source_file, '/', 1)
)
WHERE first_line <> '' AND misplaced_fields <> ''
