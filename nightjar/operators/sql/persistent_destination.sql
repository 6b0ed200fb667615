-- Persistent destination: repeated contact on an unusual port to an external host few internal hosts use.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_ip IS NOT NULL
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND dest_port IS NOT NULL AND dest_port NOT IN (80, 443, 53, 123)
), w AS (
  SELECT f.*, (epoch_us(t) // 60000000) * 60000000 - i * 60000000 AS ws FROM f, range(10) r(i)
), h AS (
  SELECT dest_ip, ws, count(DISTINCT src_ip)::BIGINT AS internal_hosts_contacting FROM w GROUP BY dest_ip, ws
), a AS (
  SELECT src_ip, dest_ip, dest_port, ws, count(*)::BIGINT AS connection_count,
         coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes_sent,
         coalesce(sum(bytes_received), 0)::BIGINT AS total_bytes_received
  FROM w GROUP BY src_ip, dest_ip, dest_port, ws
)
SELECT a.src_ip, make_timestamp(a.ws) AS window_start, make_timestamp(a.ws + 600000000) AS window_end,
       a.dest_ip, a.dest_port, a.connection_count, h.internal_hosts_contacting,
       a.total_bytes_sent, a.total_bytes_received,
       CASE WHEN connection_count >= 20 THEN 'CRITICAL' WHEN connection_count >= 10 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM a JOIN h ON a.dest_ip = h.dest_ip AND a.ws = h.ws
WHERE a.connection_count >= 5 AND h.internal_hosts_contacting < 5
