-- Rare external source: inbound traffic from new, unknown or rarely contacted sources, 10 min sliding by 2 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, coalesce(host, server_name, dest_ip) AS name FROM e
  WHERE direction = 'inbound'
    AND (reputation IN ('unknown', 'suspicious') OR first_seen_days <= 7 OR internal_hosts_contacting <= 2)
), w AS (
  SELECT f.*, (epoch_us(t) // 120000000) * 120000000 - i * 120000000 AS ws FROM f, range(5) r(i)
), a AS (
  SELECT src_ip, ws, count(DISTINCT name)::BIGINT AS rare_source_count,
         coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), '') AS sources
  FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       rare_source_count, sources, 'HIGH' AS severity
FROM a WHERE rare_source_count >= 1
