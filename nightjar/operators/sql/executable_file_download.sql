-- Executable file download: inbound executable or script files per host in 5 min tumbling windows.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 300000000) * 300000000 AS ws FROM e
  WHERE log_type IN ('files', 'http') AND direction = 'inbound'
    AND (coalesce(mime_type IN ('application/x-dosexec', 'application/x-msdownload', 'application/x-executable',
                                'application/x-sh', 'application/javascript', 'text/x-powershell'), false)
         OR coalesce(ends_with(filename, '.exe') OR ends_with(filename, '.dll') OR ends_with(filename, '.scr')
                     OR ends_with(filename, '.ps1') OR ends_with(filename, '.bat') OR ends_with(filename, '.cmd')
                     OR ends_with(filename, '.vbs') OR ends_with(filename, '.js'), false))
), a AS (
  SELECT src_ip, ws, count(*)::BIGINT AS download_count,
         coalesce(string_agg(DISTINCT filename, ', ' ORDER BY filename), '') AS filenames,
         coalesce(string_agg(DISTINCT mime_type, ', ' ORDER BY mime_type), '') AS mime_types
  FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       download_count, filenames, mime_types, 'HIGH' AS severity
FROM a WHERE download_count >= 1
