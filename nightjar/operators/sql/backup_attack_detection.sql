-- Backup tampering incidents with the latest counts of each stage.
WITH s AS (
  SELECT * FROM signal_feed WHERE src_ip IS NOT NULL AND signal_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ingest_time) = 1
), r AS (
  SELECT rule_id, detection_type, severity, confidence, time_window_minutes::BIGINT * 60000000 AS w,
         len(list_distinct(required_signals)) AS k, unnest(list_distinct(required_signals)) AS rtype
  FROM detection_rules WHERE required_signals = ['BACKUP_SERVER_CONTACT', 'ADMIN_MANAGEMENT_PROTOCOL', 'DESTRUCTIVE_RECOVERY_ACTION']
), t AS (
  SELECT r.*, s.signal_id, s.signal_type, s.src_ip, s.dest_ip, s.attributes, s.signal_time,
         epoch_us(s.signal_time) AS ts
  FROM s JOIN r ON s.signal_type = r.rtype
), c AS (
  SELECT DISTINCT a.rule_id, a.src_ip, a.ts, a.w FROM t a
  WHERE (SELECT count(DISTINCT b.signal_type) FROM t b
         WHERE b.rule_id = a.rule_id AND b.src_ip = a.src_ip AND b.ts BETWEEN a.ts - a.w AND a.ts) = a.k
), d AS (
  SELECT x.* FROM c x WHERE NOT EXISTS (
    SELECT 1 FROM c y WHERE y.rule_id = x.rule_id AND y.src_ip = x.src_ip AND y.ts < x.ts AND y.ts >= x.ts - x.w)
)
SELECT d.rule_id, d.src_ip, make_timestamp(d.ts) AS detected_at, min(b.signal_time) AS first_signal_time, count(*)::BIGINT AS signal_count, coalesce(TRY_CAST(arg_max(CASE WHEN json_valid(b.attributes) THEN json_extract_string(b.attributes, '$.backup_target_count') END, (b.ts, b.signal_id)) FILTER (WHERE b.signal_type = 'BACKUP_SERVER_CONTACT') AS BIGINT), 0) AS backup_target_count, coalesce(TRY_CAST(arg_max(CASE WHEN json_valid(b.attributes) THEN json_extract_string(b.attributes, '$.admin_service_count') END, (b.ts, b.signal_id)) FILTER (WHERE b.signal_type = 'ADMIN_MANAGEMENT_PROTOCOL') AS BIGINT), 0) AS admin_service_count, coalesce(TRY_CAST(arg_max(CASE WHEN json_valid(b.attributes) THEN json_extract_string(b.attributes, '$.destructive_action_count') END, (b.ts, b.signal_id)) FILTER (WHERE b.signal_type = 'DESTRUCTIVE_RECOVERY_ACTION') AS BIGINT), 0) AS destructive_action_count
FROM d JOIN t b ON b.rule_id = d.rule_id AND b.src_ip = d.src_ip AND b.ts BETWEEN d.ts - d.w AND d.ts
GROUP BY d.rule_id, d.src_ip, d.ts
