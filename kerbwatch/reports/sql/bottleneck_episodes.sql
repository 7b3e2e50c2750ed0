-- uses: congestion_analysis
WITH observed AS (
    SELECT vehicle_id, trip_id, local_ping_timestamp AS seen,
           bool_or(is_congestion_bottleneck) AS flagged,
           list(current_stop_sequence) FILTER (is_congestion_bottleneck) AS sequences
    FROM congestion_analysis
    WHERE vehicle_id <> ''
    GROUP BY ALL
), breaks AS (
    SELECT *, NOT flagged OR seen - lag(seen) OVER w > INTERVAL 5 MINUTE AS is_break
    FROM observed
    WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY seen)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER w AS episode
    FROM breaks
    WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY seen)
)
SELECT vehicle_id, trip_id, min(seen) AS started_at, max(seen) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       count(*) AS observations, min(list_min(sequences)) AS min_stop_sequence,
       max(list_max(sequences)) AS max_stop_sequence
FROM numbered
WHERE flagged
GROUP BY vehicle_id, trip_id, episode
HAVING observations >= 2
