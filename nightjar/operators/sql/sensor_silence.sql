-- Assets without events for an hour or more, between their own events and the ends of the table's span.
WITH e AS (
  SELECT event_id, src_ip, dest_ip, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), span AS (SELECT min(t) AS a, max(t) AS b FROM e),
p AS (
  SELECT asset_ip, t FROM asset_inventory JOIN e ON src_ip = asset_ip
  UNION ALL SELECT asset_ip, a FROM asset_inventory, span
  UNION ALL SELECT asset_ip, b FROM asset_inventory, span
), g AS (
  SELECT asset_ip, t AS a, lead(t) OVER (PARTITION BY asset_ip ORDER BY t) AS b FROM p
)
SELECT g.asset_ip, hostname, role, criticality, g.a AS silence_start, g.b AS silence_end,
       (epoch_us(g.b) - epoch_us(g.a)) / 60e6 AS silence_minutes,
       (SELECT count(DISTINCT event_id) FROM e WHERE dest_ip = g.asset_ip AND t BETWEEN g.a AND g.b) AS received_count
FROM g JOIN asset_inventory i ON i.asset_ip = g.asset_ip
WHERE epoch_us(g.b) - epoch_us(g.a) >= 3600000000
