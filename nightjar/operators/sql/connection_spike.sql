-- Connection spike: rows per internal host per 60 s tumbling window against mean 10, deviation 3.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 60000000) * 60000000 AS ws FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
), g AS (
  SELECT src_ip, ws, count(*)::BIGINT AS connection_count FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       connection_count, (connection_count - 10) / 3.0 AS deviation_score,
       CASE WHEN (connection_count - 10) / 3.0 > 5 THEN 'CRITICAL'
            WHEN (connection_count - 10) / 3.0 > 4 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM g WHERE (connection_count - 10) / 3.0 > 3
