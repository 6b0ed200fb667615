-- One row per event_id with a time and a non-blank source; event_time filled from ts.
WITH d AS (
  SELECT * FROM net_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
)
SELECT event_id, ingest_time, coalesce(event_time, ts) AS event_time, log_type, src_ip, dest_ip, dest_port, protocol,
       service, dest_role, action, direction, is_outbound, bytes_transferred, bytes_sent, bytes_received,
       connection_count, query, query_type, host, server_name, domain, uri, method, status_code, filename, mime_type,
       file_source, sha256, reputation, first_seen_days, internal_hosts_contacting, comment
FROM d WHERE coalesce(event_time, ts) IS NOT NULL AND src_ip IS NOT NULL AND regexp_matches(src_ip, '\S')
