-- The fate of each landing day's records.
-- uses: checked_records
SELECT source_name, landed_at::DATE AS landing_date,
    count(*) AS bronze_rows,
    count(*) FILTER (is_valid AND arrival_no = 1) AS silver_rows,
    count(*) FILTER (NOT is_valid) AS quarantined_rows,
    count(*) FILTER (is_valid AND arrival_no > 1 AND first_is_valid) AS duplicate_rows,
    count(*) FILTER (is_valid AND NOT first_is_valid) AS shadowed_rows
FROM (
    SELECT *, rejection_reason IS NULL AS is_valid,
        first_value(is_valid) OVER (PARTITION BY source_name, record_id ORDER BY arrival_no)
            AS first_is_valid
    FROM checked_records
)
GROUP BY ALL
