-- Pair correlation: as the span test with (src_ip, dest_ip) as the entity.
WITH s AS (
  SELECT * FROM signal_feed WHERE src_ip IS NOT NULL AND signal_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ingest_time) = 1
), r AS (
  SELECT rule_id, time_window_minutes::BIGINT * 60000000 AS w,
         len(list_distinct(required_signals)) AS k, unnest(list_distinct(required_signals)) AS signal_type
  FROM detection_rules
), t AS (
  SELECT r.*, s.src_ip, s.dest_ip, s.signal_time, s.signal_type AS st
  FROM s JOIN r ON s.signal_type = r.signal_type WHERE s.dest_ip IS NOT NULL
)
SELECT rule_id, src_ip, dest_ip, count(*)::BIGINT AS signal_count,
       min(signal_time) AS first_signal_time, max(signal_time) AS last_signal_time
FROM t GROUP BY rule_id, src_ip, dest_ip
HAVING count(DISTINCT st) = any_value(k) AND epoch_us(max(signal_time)) - epoch_us(min(signal_time)) <= any_value(w)
