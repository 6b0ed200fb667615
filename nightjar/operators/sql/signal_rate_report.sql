-- Signals, hosts and critical signals per UTC hour and type.
SELECT make_timestamp((epoch_us(signal_time) // 3600000000) * 3600000000) AS hour_start, signal_type,
       count(DISTINCT signal_id)::BIGINT AS signal_count, count(DISTINCT src_ip)::BIGINT AS host_count,
       count(DISTINCT signal_id) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical_count
FROM (SELECT * FROM signal_feed WHERE src_ip IS NOT NULL AND signal_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ingest_time) = 1) GROUP BY 1, 2
