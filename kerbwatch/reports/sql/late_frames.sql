WITH frames AS (
    SELECT DISTINCT frame_id, feed_id, fetch_time, received_time,
           coalesce(len([1 FOR e IN entity IF e.vehicle IS NOT NULL]), 0) AS reports
    FROM feed_frames
)
SELECT f.frame_id, f.feed_id, f.fetch_time,
       max(epoch_us(e.fetch_time) - epoch_us(f.fetch_time)) / 1e6 AS seconds_behind,
       seconds_behind > 48 * 3600 AS is_expired, f.reports
FROM frames f
JOIN frames e
  ON e.feed_id = f.feed_id AND e.received_time < f.received_time AND e.fetch_time > f.fetch_time
GROUP BY f.frame_id, f.feed_id, f.fetch_time, f.reports
