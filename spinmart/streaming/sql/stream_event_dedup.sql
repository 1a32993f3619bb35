SELECT DISTINCT * EXCLUDE (arrived_at) FROM listen_events
