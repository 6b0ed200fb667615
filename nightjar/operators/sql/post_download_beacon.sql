-- Post-download beacon: repeated small outbound connections to new destinations, 10 min sliding by 1 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT *, coalesce(host, server_name, dest_ip) AS name FROM e
  WHERE direction = 'outbound' AND first_seen_days <= 7 AND connection_count >= 3 AND bytes_transferred <= 1000000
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
