-- Each rule's daily failure rate.
-- uses: obs_quality_expectations
SELECT *,
    ((20001 * failed_records + passed_records) // nullif(2 * (passed_records + failed_records), 0))
        / 10000 AS failure_rate
FROM (
    SELECT dataset_name, item ->> '$.name' AS rule_name, event_time::DATE AS event_date,
        count(*) AS report_count,
        sum(coalesce(try_cast(regexp_extract(item ->> '$.passed_records', '^-?[0-9]+$')
            AS BIGINT), 0))::BIGINT AS passed_records,
        sum(coalesce(try_cast(regexp_extract(item ->> '$.failed_records', '^-?[0-9]+$')
            AS BIGINT), 0))::BIGINT AS failed_records
    FROM (
        SELECT *, unnest(json_extract(expectations, '$[*]')) AS item FROM obs_quality_expectations
    )
    GROUP BY ALL
)
