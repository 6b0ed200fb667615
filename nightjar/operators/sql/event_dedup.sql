-- One row per distinct event_id.
SELECT event_id, ingest_time, event_time, ts, src_ip, dest_ip, dest_port, log_type
FROM net_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
