-- Command exchange: sessions (gap over 2 min splits) of small requests and larger replies.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_ip IS NOT NULL
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND bytes_sent > 0 AND bytes_received > 0
), l AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY src_ip, dest_ip, dest_port ORDER BY t) IS NULL
                   OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY src_ip, dest_ip, dest_port ORDER BY t)) > 120000000
                 THEN 1 ELSE 0 END AS brk
  FROM f
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY src_ip, dest_ip, dest_port ORDER BY t) AS sid FROM l
), a AS (
  SELECT src_ip, dest_ip, dest_port, sid, min(t) AS s0, max(t) AS s1, count(*)::BIGINT AS exchange_count,
         avg(bytes_sent) AS avg_request_size, avg(bytes_received) AS avg_response_size,
         sum(bytes_sent)::BIGINT AS total_sent, sum(bytes_received)::BIGINT AS total_received
  FROM s GROUP BY src_ip, dest_ip, dest_port, sid
)
SELECT src_ip, make_timestamp(epoch_us(s0)) AS window_start, make_timestamp(epoch_us(s1) + 120000000) AS window_end,
       dest_ip, dest_port, exchange_count, avg_request_size, avg_response_size, total_sent, total_received,
       total_received / total_sent AS response_ratio,
       CASE WHEN exchange_count >= 10 THEN 'CRITICAL' WHEN exchange_count >= 5 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM a
WHERE exchange_count >= 3 AND avg_request_size < 500 AND avg_response_size > 2 * avg_request_size
  AND total_received / total_sent > 3
