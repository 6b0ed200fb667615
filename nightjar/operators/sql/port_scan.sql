-- Port scan: distinct destination ports per internal host in 60 s windows sliding by 10 s.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%') AND dest_port IS NOT NULL
), w AS (
  SELECT f.*, (epoch_us(t) // 10000000) * 10000000 - i * 10000000 AS ws FROM f, range(6) r(i)
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(DISTINCT dest_port)::BIGINT AS unique_ports,
       CASE WHEN count(DISTINCT dest_port) > 50 THEN 'CRITICAL'
            WHEN count(DISTINCT dest_port) > 30 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM w GROUP BY src_ip, ws HAVING count(DISTINCT dest_port) > 20
