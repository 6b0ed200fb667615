-- Data staging: large internal copies over file-transfer ports per host in 5 min tumbling windows.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 300000000) * 300000000 AS ws FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND dest_port IN (445, 22, 21, 2049) AND bytes_transferred > 1000000
), a AS (
  SELECT src_ip, ws, sum(bytes_transferred)::BIGINT AS total_bytes, count(DISTINCT dest_ip)::BIGINT AS unique_destinations,
         count(*)::BIGINT AS transfer_count
  FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       total_bytes, unique_destinations, transfer_count, (total_bytes - 1e8) / 5e7 AS staging_score,
       CASE WHEN total_bytes > 1e9 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM a WHERE total_bytes > 5e8
