-- Destructive recovery action: deletions of backups and snapshots per host in 5 min tumbling windows.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, (epoch_us(t) // 300000000) * 300000000 AS ws FROM e
  WHERE (dest_role LIKE '%backup%' OR dest_role LIKE '%snapshot%')
    AND action IN ('delete_snapshot', 'delete_backup', 'disable_backup_job', 'stop_backup_service', 'purge_restore_point')
), a AS (
  SELECT src_ip, ws, count(*)::BIGINT AS destructive_action_count,
         string_agg(DISTINCT action, ', ' ORDER BY action) AS actions_list
  FROM f GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       destructive_action_count, actions_list, 'CRITICAL' AS severity
FROM a WHERE destructive_action_count >= 2
