-- High-entropy DNS: queries whose long first label has high character entropy, 5 min sliding by 1 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, split_part(lower(query), '.', 1) AS ll FROM e
  WHERE protocol = 'DNS' AND query IS NOT NULL
    AND (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
), c AS (
  SELECT *, string_split(ll, '') AS ch FROM f WHERE length(ll) >= 24
), h AS (
  SELECT *, round(-list_sum(list_transform(list_distinct(ch),
             lambda x: (len(list_filter(ch, lambda y: y = x)) / len(ch)) * log2(len(list_filter(ch, lambda y: y = x)) / len(ch)))), 9) AS ent
  FROM c
), w AS (
  SELECT h.*, (epoch_us(t) // 60000000) * 60000000 - i * 60000000 AS ws FROM h, range(5) r(i) WHERE ent >= 3.5
), a AS (
  SELECT src_ip, ws, count(*)::BIGINT AS suspicious_query_count, avg(ent) AS avg_entropy FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       suspicious_query_count, avg_entropy,
       CASE WHEN suspicious_query_count >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM a WHERE suspicious_query_count >= 10
