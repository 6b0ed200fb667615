-- Valid rules, one row per distinct required type with the index of its first occurrence.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY rule_id) AS n FROM detection_rules
), v AS (
  SELECT * FROM r
  WHERE rule_id IS NOT NULL AND n = 1 AND len(required_signals) > 0 AND time_window_minutes > 0
    AND len(list_filter(required_signals, lambda s: s IS NULL OR NOT list_contains([
      'PORT_SCAN', 'CONNECTION_SPIKE', 'PRIVILEGED_ACCESS', 'PERIODIC_BEACON', 'PERSISTENT_DESTINATION',
      'COMMAND_EXCHANGE', 'DATA_STAGING', 'OUTBOUND_SPIKE', 'DESTINATION_DIVERSITY', 'DNS_QUERY_BURST',
      'HIGH_ENTROPY_DNS', 'ENCODED_TUNNELING_PATTERN', 'BACKUP_SERVER_CONTACT', 'ADMIN_MANAGEMENT_PROTOCOL',
      'DESTRUCTIVE_RECOVERY_ACTION', 'EXECUTABLE_FILE_DOWNLOAD', 'RARE_EXTERNAL_SOURCE', 'POST_DOWNLOAD_BEACON'], s))) = 0
), e AS (
  SELECT rule_id, unnest(required_signals) AS signal_type, unnest(range(len(required_signals))) AS pos,
         time_window_minutes, detection_type, severity, confidence
  FROM v
)
SELECT rule_id, signal_type, min(pos)::INTEGER AS position, any_value(time_window_minutes) AS time_window_minutes,
       any_value(detection_type) AS detection_type, any_value(severity) AS severity, any_value(confidence) AS confidence
FROM e GROUP BY rule_id, signal_type
