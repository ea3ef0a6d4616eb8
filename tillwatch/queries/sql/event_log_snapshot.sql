-- The event log, unchanged.
SELECT event_id, event_time, event_type, origin, severity, message, details FROM flow_events
