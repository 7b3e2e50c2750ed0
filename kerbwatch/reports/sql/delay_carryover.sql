-- uses: tracked_pings, trip_timeline
WITH runs AS (
    SELECT trip_id, route_id, service_date,
           arg_min(actual_arrival_timestamp, stop_order) AS started,
           arg_max(actual_arrival_timestamp, stop_order) AS ended,
           arg_min(delay_minutes, stop_order) AS start_delay_minutes,
           arg_max(delay_minutes, stop_order) AS end_delay_minutes
    FROM trip_timeline
    GROUP BY ALL
), reports AS (
    SELECT trip_id, route_id, vehicle_id, count(*) AS n,
           timezone('America/Los_Angeles', timezone('UTC', ping_timestamp))::DATE AS service_date
    FROM tracked_pings
    WHERE vehicle_id <> ''
    GROUP BY ALL
), vehicles AS (
    SELECT trip_id, route_id, service_date,
           first(vehicle_id ORDER BY n DESC, vehicle_id) AS vehicle_id
    FROM reports
    GROUP BY ALL
)
SELECT vehicle_id, trip_id, route_id, service_date, lag(trip_id) OVER w AS previous_trip_id,
       (epoch_us(started) - epoch_us(lag(ended) OVER w)) / 6e7 AS layover_minutes,
       lag(end_delay_minutes) OVER w AS previous_end_delay_minutes,
       start_delay_minutes, end_delay_minutes
FROM runs JOIN vehicles USING (trip_id, route_id, service_date)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY started, trip_id, route_id, service_date)
QUALIFY layover_minutes BETWEEN 0 AND 60
