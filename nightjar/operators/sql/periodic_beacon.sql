-- Periodic beacon: gaps since the previous row of the same (src, dest) over the whole input,
-- then mean and population deviation per (src, dest, port) in 5 min windows sliding by 30 s.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_ip IS NOT NULL
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND NOT dest_ip LIKE '151.101.%'
), g AS (
  SELECT *, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY src_ip, dest_ip ORDER BY t, coalesce(dest_port, -1)))) / 1e6 AS gap FROM f
), w AS (
  SELECT g.*, (epoch_us(t) // 30000000) * 30000000 - i * 30000000 AS ws FROM g, range(10) r(i)
), a AS (
  SELECT src_ip, dest_ip, dest_port, ws, count(*)::BIGINT AS connection_count, count(gap) AS ngap,
         avg(gap) AS avg_interval_seconds, stddev_pop(gap) AS interval_stddev
  FROM w GROUP BY src_ip, dest_ip, dest_port, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       dest_ip, dest_port, connection_count, avg_interval_seconds, interval_stddev,
       CASE WHEN connection_count >= 10 THEN 'CRITICAL' WHEN connection_count >= 5 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM a
WHERE connection_count >= 3 AND ngap >= 1 AND avg_interval_seconds > 0
  AND interval_stddev / avg_interval_seconds < 0.3
