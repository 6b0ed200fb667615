-- Minutes above Q3 + 1.5 IQR of the host's non-empty minutes.
WITH m AS (
  SELECT src_ip, epoch_us(coalesce(event_time, ts)) // 60000000 AS minute, count(*) AS n FROM net_events
  WHERE coalesce(event_time, ts) IS NOT NULL AND (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%') GROUP BY 1, 2
), q AS (SELECT src_ip, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM m GROUP BY 1)
SELECT m.src_ip, make_timestamp(m.minute * 60000000) AS window_start, make_timestamp((m.minute + 1) * 60000000) AS window_end,
       m.n::BIGINT AS connection_count, q.q1::DOUBLE AS q1, q.q3::DOUBLE AS q3, (q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS upper_fence
FROM m JOIN q USING (src_ip) WHERE m.n > q.q3 + 1.5 * (q.q3 - q.q1)
