-- DNS query burst: queries and distinct queries per internal host in 5 min tumbling windows.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 300000000) * 300000000 AS ws FROM e
  WHERE protocol = 'DNS' AND dest_port = 53 AND query IS NOT NULL
    AND (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
), a AS (
  SELECT src_ip, ws, count(*)::BIGINT AS query_count, count(DISTINCT query)::BIGINT AS unique_queries
  FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       query_count, unique_queries, CASE WHEN query_count >= 40 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM a WHERE query_count >= 25 AND unique_queries >= 20
