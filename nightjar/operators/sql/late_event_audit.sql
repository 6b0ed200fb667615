-- Events older than the running maximum event time of earlier arrivals minus ten minutes.
WITH d AS (
  SELECT * FROM net_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
), e AS (SELECT event_id, ingest_time, coalesce(event_time, ts) AS t FROM d WHERE coalesce(event_time, ts) IS NOT NULL),
w AS (
  SELECT *, max(epoch_us(t)) OVER (ORDER BY ingest_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm
  FROM e
)
SELECT event_id, t AS event_time, ingest_time, make_timestamp(wm) AS watermark,
       (wm - epoch_us(t)) / 1e6 AS lateness_seconds
FROM w WHERE wm IS NOT NULL AND epoch_us(t) < wm
