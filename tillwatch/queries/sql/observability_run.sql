-- The size and record total of each monitoring object.
-- uses: obs_records_by_layer, obs_quarantine_rejections, obs_quality_expectations
SELECT 'event_log_snapshot' AS object_name, count(*) AS row_count, NULL::BIGINT AS record_total
FROM flow_events
UNION ALL
SELECT 'obs_records_by_layer', count(*), sum(processed_records)::BIGINT FROM obs_records_by_layer
UNION ALL
SELECT 'obs_quarantine_rejections', count(*), sum(rejected_records)::BIGINT
FROM obs_quarantine_rejections
UNION ALL
SELECT 'obs_quality_expectations', count(*), NULL FROM obs_quality_expectations
