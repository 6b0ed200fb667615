-- Destination diversity: sizeable transfers to many distinct external hosts, 10 min sliding by 2 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_ip IS NOT NULL
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND NOT (dest_ip LIKE '13.%' OR dest_ip LIKE '52.%' OR dest_ip LIKE '3.%' OR dest_ip LIKE '40.%'
             OR dest_ip LIKE '104.%' OR dest_ip LIKE '172.217.%' OR dest_ip LIKE '142.250.%')
    AND bytes_transferred > 100000
), w AS (
  SELECT f.*, (epoch_us(t) // 120000000) * 120000000 - i * 120000000 AS ws FROM f, range(5) r(i)
), a AS (
  SELECT src_ip, ws, count(DISTINCT dest_ip)::BIGINT AS unique_destinations,
         count(DISTINCT CASE WHEN dest_port = 443 THEN dest_ip END)::BIGINT AS https_destinations,
         count(DISTINCT CASE WHEN dest_port = 80 THEN dest_ip END)::BIGINT AS http_destinations,
         sum(bytes_transferred)::BIGINT AS total_bytes_sent, count(*)::BIGINT AS connection_count
  FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       unique_destinations, https_destinations, http_destinations, total_bytes_sent, connection_count,
       CASE WHEN unique_destinations > 20 THEN 'VERY_HIGH' WHEN unique_destinations > 10 THEN 'HIGH'
            WHEN unique_destinations > 5 THEN 'MEDIUM' ELSE 'LOW' END AS diversity_level,
       CASE WHEN unique_destinations > 15 THEN 'HIGH' WHEN unique_destinations > 10 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM a WHERE unique_destinations >= 5 AND total_bytes_sent > 5e7
