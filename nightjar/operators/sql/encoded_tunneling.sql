-- Encoded tunnelling: distinct encoded first labels under one registered domain, 10 min sliding by 2 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, string_split(lower(query), '.') AS lbl FROM e
  WHERE protocol = 'DNS' AND query IS NOT NULL AND query_type IN ('A', 'TXT', 'NULL')
    AND (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
), g AS (
  SELECT *, lbl[1] AS ll, lbl[len(lbl) - 1] || '.' || lbl[len(lbl)] AS tunnel_domain FROM f
  WHERE len(lbl) >= 3 AND regexp_matches(lbl[1], '^[a-z0-9]{24,}$')
), w AS (
  SELECT g.*, (epoch_us(t) // 120000000) * 120000000 - i * 120000000 AS ws FROM g, range(5) r(i)
), a AS (
  SELECT src_ip, tunnel_domain, ws, count(DISTINCT ll)::BIGINT AS encoded_chunk_count,
         string_agg(DISTINCT query_type, ', ' ORDER BY query_type) AS query_types
  FROM w GROUP BY src_ip, tunnel_domain, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       tunnel_domain, encoded_chunk_count, query_types,
       CASE WHEN encoded_chunk_count >= 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM a WHERE encoded_chunk_count >= 12
