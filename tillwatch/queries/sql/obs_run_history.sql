-- Duration, outcome and volume per run.
-- uses: parsed_events
SELECT origin.update_id AS update_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
    duration_seconds > 7200 AS over_time_limit,
    last(state ORDER BY event_time NULLS FIRST, event_id)
        FILTER (event_type = 'update_progress' AND state IS NOT NULL) AS final_state,
    count(*) FILTER (severity = 'ERROR') AS error_events,
    coalesce(sum(num_output_rows) FILTER (event_type = 'flow_progress'), 0)::BIGINT AS output_rows
FROM (SELECT DISTINCT ON (event_id) * FROM parsed_events)
WHERE origin.update_id IS NOT NULL
GROUP BY origin.update_id
