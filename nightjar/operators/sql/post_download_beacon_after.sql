-- Post-download beacon counting only connections within 10 min after a risky download by the same host.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), d AS (
  SELECT src_ip, t AS dt FROM e
  WHERE log_type IN ('files', 'http') AND direction = 'inbound'
    AND (coalesce(mime_type IN ('application/x-dosexec', 'application/x-msdownload', 'application/x-executable',
                                'application/x-sh', 'application/javascript', 'text/x-powershell'), false)
         OR coalesce(ends_with(filename, '.exe') OR ends_with(filename, '.dll') OR ends_with(filename, '.scr')
                     OR ends_with(filename, '.ps1') OR ends_with(filename, '.bat') OR ends_with(filename, '.cmd')
                     OR ends_with(filename, '.vbs') OR ends_with(filename, '.js'), false))
), f AS (
  SELECT *, coalesce(host, server_name, dest_ip) AS name FROM e
  WHERE direction = 'outbound' AND first_seen_days <= 7 AND connection_count >= 3 AND bytes_transferred <= 1000000
    AND EXISTS (SELECT 1 FROM d WHERE d.src_ip = e.src_ip AND d.dt <= e.t AND e.t <= d.dt + INTERVAL 10 MINUTE)
), w AS (
  SELECT f.*, (epoch_us(t) // 60000000) * 60000000 - i * 60000000 AS ws FROM f, range(10) r(i)
), a AS (
  SELECT src_ip, ws, count(DISTINCT name)::BIGINT AS new_destination_count, sum(connection_count)::BIGINT AS connection_count,
         coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), '') AS destinations
  FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       new_destination_count, connection_count, destinations, 'CRITICAL' AS severity
FROM a WHERE connection_count >= 3
