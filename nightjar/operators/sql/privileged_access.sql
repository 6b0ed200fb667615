-- Privileged access: administrative services and targets per internal host, 60 s sliding by 10 s.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, CASE dest_port WHEN 22 THEN 'SSH' WHEN 445 THEN 'SMB' WHEN 3389 THEN 'RDP'
                           WHEN 5985 THEN 'WinRM' WHEN 5986 THEN 'WinRM-HTTPS' END AS label
  FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')
    AND dest_port IN (22, 445, 3389, 5985, 5986)
), w AS (
  SELECT f.*, (epoch_us(t) // 10000000) * 10000000 - i * 10000000 AS ws FROM f, range(6) r(i)
), g AS (
  SELECT src_ip, ws, count(DISTINCT dest_port)::BIGINT AS unique_services,
         count(DISTINCT dest_ip)::BIGINT AS unique_targets,
         string_agg(DISTINCT label, ', ' ORDER BY label) AS services_list
  FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       unique_services, unique_targets, services_list,
       CASE WHEN unique_services >= 3 THEN 'CRITICAL' WHEN unique_services = 2 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM g WHERE unique_services >= 2 OR unique_targets >= 3
