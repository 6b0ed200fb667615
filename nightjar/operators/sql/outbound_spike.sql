-- Outbound spike: uploads to external hosts per internal host, 5 min sliding by 1 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_ip IS NOT NULL
    AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
    AND dest_port IN (80, 443, 22, 21, 53)
), w AS (
  SELECT f.*, (epoch_us(t) // 60000000) * 60000000 - i * 60000000 AS ws FROM f, range(5) r(i)
), a AS (
  SELECT src_ip, ws,
         coalesce(sum(CASE WHEN is_outbound THEN bytes_transferred END), 0)::BIGINT AS bytes_uploaded,
         coalesce(sum(CASE WHEN is_outbound = false THEN bytes_transferred END), 0)::BIGINT AS bytes_downloaded,
         count(CASE WHEN is_outbound THEN 1 END)::BIGINT AS upload_count,
         count(DISTINCT dest_ip)::BIGINT AS unique_destinations
  FROM w GROUP BY src_ip, ws
), b AS (
  SELECT *, CASE WHEN bytes_downloaded > 0 THEN bytes_uploaded / bytes_downloaded ELSE 999.0 END AS upload_ratio,
         (bytes_uploaded - 5e7) / 2.5e7 AS deviation_score
  FROM a
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       bytes_uploaded, bytes_downloaded, upload_count, unique_destinations, upload_ratio, deviation_score,
       CASE WHEN bytes_uploaded > 2e9 THEN 'CRITICAL' WHEN bytes_uploaded > 1e9 THEN 'HIGH'
            WHEN bytes_uploaded > 5e8 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM b WHERE bytes_uploaded > 1e9 OR deviation_score > 3 OR upload_ratio > 10
