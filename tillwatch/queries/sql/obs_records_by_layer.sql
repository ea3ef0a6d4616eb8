-- Rows written per layer, dataset and day.
-- uses: parsed_events
SELECT
    CASE
        WHEN regexp_full_match(dataset_name, '(?s)(.*bronze[.])?(transactions|merchants|users)')
            THEN 'Bronze'
        WHEN regexp_matches(dataset_name, '(?s)silver.(transactions|merchants|users)$|quarantine')
            THEN 'Silver'
        WHEN regexp_matches(dataset_name, '(?s)gold.') THEN 'Gold'
        ELSE 'Other'
    END AS layer,
    dataset_name, event_date, sum(num_output_rows)::BIGINT AS processed_records
FROM parsed_events
WHERE event_type = 'flow_progress'
GROUP BY ALL
