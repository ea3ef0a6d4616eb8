-- The event log with the values that monitoring reads from well-formed details.
SELECT *, origin.flow_name AS dataset_name, event_time::DATE AS event_date,
    try_cast(regexp_extract(document ->> '$.flow_progress.metrics.num_output_rows', '^-?[0-9]+$')
        AS BIGINT) AS num_output_rows,
    document -> '$.flow_progress.data_quality.expectations' AS results,
    document ->> '$.update_progress.state' AS state
FROM (SELECT *, try_cast(details AS JSON) AS document FROM flow_events)
