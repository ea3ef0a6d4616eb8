-- The rule results in each progress event.
-- uses: parsed_events
SELECT event_time, dataset_name, results::VARCHAR AS expectations
FROM parsed_events
WHERE event_type = 'flow_progress' AND json_type(results) <> 'NULL'
