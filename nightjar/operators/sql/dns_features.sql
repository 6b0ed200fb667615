-- Per-query DNS features of every DNS event with a query.
WITH q AS (
  SELECT event_id, lower(query) AS query_lower, string_split(lower(query), '.') AS labels
  FROM net_events WHERE protocol = 'DNS' AND query IS NOT NULL
), l AS (SELECT *, labels[1] AS left_label FROM q)
SELECT event_id, query_lower, left_label, len(labels)::INTEGER AS label_count,
       CASE WHEN len(labels) >= 3 THEN labels[len(labels) - 1] || '.' || labels[len(labels)] END AS registered_domain,
       CASE WHEN length(left_label) = 0 THEN 0.0 ELSE round(-list_sum(list_transform(list_distinct(string_split(left_label, '')),
            lambda c: (len(list_filter(string_split(left_label, ''), lambda x: x = c)) / length(left_label))
               * log2(len(list_filter(string_split(left_label, ''), lambda x: x = c)) / length(left_label)))), 9) END AS label_entropy,
       regexp_matches(left_label, '^[a-z0-9]{24,}$') AS is_encoded
FROM l
