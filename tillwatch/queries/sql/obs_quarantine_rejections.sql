-- Rejected records per source, reason and day.
-- uses: checked_records
SELECT source_name, rejection_reason, landed_at::DATE AS rejection_date,
    count(*) AS rejected_records
FROM checked_records
WHERE rejection_reason IS NOT NULL
GROUP BY ALL
