-- Admin management protocol: administration ports against backup infrastructure, 5 min sliding by 1 min.
WITH e AS (
  SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL
), f AS (
  SELECT * FROM e
  WHERE (dest_role LIKE '%backup%' OR dest_role LIKE '%snapshot%')
    AND dest_port IN (22, 135, 445, 3389, 5985, 5986)
), w AS (
  SELECT f.*, (epoch_us(t) // 60000000) * 60000000 - i * 60000000 AS ws FROM f, range(5) r(i)
), a AS (
  SELECT src_ip, ws, count(DISTINCT dest_port)::BIGINT AS admin_service_count,
         coalesce(string_agg(DISTINCT service, ', ' ORDER BY service), '') AS services_list
  FROM w GROUP BY src_ip, ws
)
SELECT src_ip, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       admin_service_count, services_list, 'HIGH' AS severity
FROM a WHERE admin_service_count >= 2
