-- Hosts with some but not all required types of a rule.
WITH s AS (SELECT * FROM signal_feed WHERE src_ip IS NOT NULL AND signal_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY ingest_time) = 1),
r AS (SELECT rule_id, list_sort(list_distinct(required_signals)) AS req FROM detection_rules),
p AS (
  SELECT r.rule_id, s.src_ip, list_sort(list_distinct(list(s.signal_type))) AS present_types, any_value(r.req) AS req
  FROM s JOIN r ON list_contains(r.req, s.signal_type) GROUP BY r.rule_id, s.src_ip
)
SELECT rule_id, src_ip, present_types, list_sort(list_filter(req, lambda x: NOT list_contains(present_types, x))) AS missing_types
FROM p WHERE len(list_filter(req, lambda x: NOT list_contains(present_types, x))) > 0
