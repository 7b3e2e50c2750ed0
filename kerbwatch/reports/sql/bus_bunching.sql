-- uses: trip_timeline
SELECT route_id, stop_id, service_date, trip_id, stop_sequence,
       lag(trip_id) OVER w AS leader_trip_id, actual_arrival_timestamp,
       (epoch_us(actual_arrival_timestamp) - epoch_us(lag(actual_arrival_timestamp) OVER w)) / 6e7
           AS headway_minutes,
       (epoch_us(scheduled_arrival_timestamp) - epoch_us(lag(scheduled_arrival_timestamp) OVER w))
           / 6e7 AS scheduled_gap_minutes
FROM trip_timeline
WHERE stop_id IS NOT NULL AND route_id <> ''
WINDOW w AS (PARTITION BY route_id, stop_id, service_date
             ORDER BY actual_arrival_timestamp, trip_id, stop_sequence)
QUALIFY leader_trip_id <> trip_id AND headway_minutes <= 2
