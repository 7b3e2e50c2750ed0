-- let tracked_pings = all_tracked_pings
-- uses: arrival_performance
SELECT *,
       (epoch_us(actual_arrival_timestamp) - epoch_us(lag(actual_arrival_timestamp) OVER w)) / 6e7
           AS headway_minutes
FROM (
    SELECT DISTINCT route_id, stop_id, service_date, trip_id, stop_sequence,
           actual_arrival_timestamp
    FROM arrival_performance
    WHERE stop_id IS NOT NULL
)
WINDOW w AS (PARTITION BY route_id, stop_id, service_date
             ORDER BY actual_arrival_timestamp, trip_id, stop_sequence)
