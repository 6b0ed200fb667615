-- First and last contact, hosts and connections per external destination.
SELECT dest_ip, min(coalesce(event_time, ts)) AS first_seen, max(coalesce(event_time, ts)) AS last_seen,
       count(DISTINCT src_ip)::BIGINT AS internal_hosts, count(*)::BIGINT AS connections
FROM net_events
WHERE coalesce(event_time, ts) IS NOT NULL AND (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%') AND dest_ip IS NOT NULL AND NOT (dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%')
GROUP BY dest_ip
