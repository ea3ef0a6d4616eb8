-- What each feed's three flows write and drop per landing day.
-- uses: checked_records, rule_checks
SELECT prefix || source_name AS flow_name, event_date, output_rows, dropped_records, failed_checks
FROM (
    SELECT source_name, landed_at::DATE AS event_date,
        count(*) AS delivered,
        count(rejection_reason) AS invalid,
        count(*) FILTER (arrival_no = 1 AND rejection_reason IS NULL) AS accepted,
        count(rejection_reason) FILTER (arrival_no = 1) AS dropped
    FROM checked_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT source_name, landed_at::DATE AS event_date, count(*) FILTER (NOT passed) AS failures
    FROM rule_checks
    GROUP BY ALL
) USING (source_name, event_date), LATERAL (VALUES
    ('bronze.', delivered, NULL, NULL),
    ('silver.', accepted, dropped, coalesce(failures, 0)),
    ('silver.quarantine_', invalid, NULL, NULL)
) AS flows (prefix, output_rows, dropped_records, failed_checks)
