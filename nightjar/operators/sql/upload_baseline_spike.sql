-- Upload windows far above the host's mean for the hour of day, empty windows counted as 0 bytes.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), days AS (SELECT DISTINCT t::DATE AS day FROM e),
a AS (
  SELECT src_ip, (epoch_us(t) // 60000000 - i) * 60000000 AS ws,
         coalesce(sum(CASE WHEN is_outbound THEN bytes_transferred END), 0)::BIGINT AS bytes_uploaded
  FROM e, range(5) r(i)
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND dest_port IN (80, 443, 22, 21, 53)
  GROUP BY ALL
), w AS (
  SELECT *, make_timestamp(ws) AS window_start, hour(make_timestamp(ws)) AS h FROM a WHERE make_timestamp(ws)::DATE IN (FROM days)
), g AS (
  SELECT src_ip, h, day, m FROM (SELECT DISTINCT src_ip, h FROM w), days, range(60) r(m)
), b AS (
  SELECT g.src_ip, g.h, avg(coalesce(bytes_uploaded, 0)) AS baseline_mean, stddev_pop(coalesce(bytes_uploaded, 0)) AS baseline_stddev
  FROM g LEFT JOIN w ON w.src_ip = g.src_ip AND w.window_start = g.day + to_hours(g.h::BIGINT) + to_minutes(g.m)
  GROUP BY g.src_ip, g.h
)
SELECT w.src_ip, window_start, window_start + INTERVAL 5 MINUTE AS window_end, bytes_uploaded, baseline_mean, baseline_stddev,
       (bytes_uploaded - baseline_mean) / baseline_stddev AS deviation_score,
       CASE WHEN bytes_uploaded > 2e9 THEN 'CRITICAL' WHEN bytes_uploaded > 1e9 THEN 'HIGH'
            WHEN bytes_uploaded > 5e8 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM w JOIN b ON w.src_ip = b.src_ip AND w.h = b.h
WHERE baseline_stddev > 0 AND (bytes_uploaded - baseline_mean) / baseline_stddev > 3
