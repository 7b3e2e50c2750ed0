WITH fetches AS (
    SELECT DISTINCT ON (frame_id) feed_id, fetch_time, date_trunc('hour', fetch_time) AS fetch_hour,
           status_code <> 200 AS failed,
           CASE WHEN NOT failed THEN [e FOR e IN entity IF e.vehicle IS NOT NULL] END AS items
    FROM feed_frames
), counts AS (
    SELECT feed_id, fetch_hour, count(*) AS frames, count(*) FILTER (failed) AS failed_frames,
           count(*) FILTER (NOT failed AND coalesce(len(items), 0) = 0) AS empty_frames,
           coalesce(sum(len(items)), 0)::BIGINT AS reports
    FROM fetches
    GROUP BY ALL
), ages AS (
    SELECT feed_id, fetch_hour,
           (epoch_us(fetch_time) - epoch_us(unnest(items).vehicle.measured_at)) / 1e6 AS age
    FROM fetches
)
SELECT counts.*, quantile_cont(age, 0.5) AS median_age_seconds,
       quantile_cont(age, 0.95) AS p95_age_seconds, count(*) FILTER (age > 120) AS stale_reports
FROM counts LEFT JOIN ages USING (feed_id, fetch_hour)
GROUP BY ALL
