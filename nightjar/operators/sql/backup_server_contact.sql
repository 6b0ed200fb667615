-- Backup server contact: distinct backup or snapshot servers per host in 5 min tumbling windows.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 300000000) * 300000000 AS ws FROM e
  WHERE dest_role LIKE '%backup%' OR dest_role LIKE '%snapshot%'
     OR service IN ('veeam', 'commvault', 'netbackup', 'rubrik') OR dest_port IN (9392, 10001)
), a AS (
  SELECT src_ip, ws, count(DISTINCT dest_ip)::BIGINT AS backup_target_count,
         coalesce(string_agg(DISTINCT dest_ip, ', ' ORDER BY dest_ip), '') AS targets_list
  FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       backup_target_count, targets_list, 'HIGH' AS severity
FROM a WHERE backup_target_count >= 2
