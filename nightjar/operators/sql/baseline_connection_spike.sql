-- Minutes far above the host's own hour-of-day baseline.
WITH e AS (SELECT *, coalesce(event_time, ts) AS t FROM net_events WHERE coalesce(event_time, ts) IS NOT NULL),
days AS (SELECT count(DISTINCT CAST(timezone('UTC', t) AS DATE)) AS n FROM e),
f AS (SELECT * FROM e WHERE (src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%')),
m AS (SELECT src_ip, epoch_us(t) // 60000000 AS minute, count(*) AS n FROM f GROUP BY 1, 2),
h AS (SELECT DISTINCT src_ip FROM f),
grid AS (SELECT h.src_ip, hr.hour_of_day FROM h, range(24) hr(hour_of_day)),
agg AS (SELECT src_ip, (minute // 60) % 24 AS hour_of_day, sum(n) AS s1, sum(n * n) AS s2 FROM m GROUP BY 1, 2),
base AS (
  SELECT g.src_ip, g.hour_of_day::INTEGER AS hour_of_day, coalesce(a.s1, 0) / (days.n * 60.0) AS mean_per_minute,
         sqrt(greatest(coalesce(a.s2, 0) / (days.n * 60.0) - pow(coalesce(a.s1, 0) / (days.n * 60.0), 2), 0)) AS stddev_per_minute,
         (days.n * 60)::BIGINT AS minutes
  FROM grid g LEFT JOIN agg a ON a.src_ip = g.src_ip AND a.hour_of_day = g.hour_of_day, days
)
SELECT m.src_ip, make_timestamp(m.minute * 60000000) AS window_start, make_timestamp((m.minute + 1) * 60000000) AS window_end,
       m.n::BIGINT AS connection_count, b.mean_per_minute AS baseline_mean, b.stddev_per_minute AS baseline_stddev,
       (m.n - b.mean_per_minute) / b.stddev_per_minute AS deviation_score,
       CASE WHEN (m.n - b.mean_per_minute) / b.stddev_per_minute > 5 THEN 'CRITICAL'
            WHEN (m.n - b.mean_per_minute) / b.stddev_per_minute > 4 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM m JOIN base b ON b.src_ip = m.src_ip AND b.hour_of_day = (m.minute // 60) % 24
WHERE b.stddev_per_minute > 0 AND (m.n - b.mean_per_minute) / b.stddev_per_minute > 3
