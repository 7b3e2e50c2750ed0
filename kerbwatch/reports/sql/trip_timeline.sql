-- uses: arrival_performance
SELECT trip_id, route_id, service_date, stop_sequence, row_number() OVER run::INTEGER AS stop_order,
       stop_id, scheduled_arrival_timestamp, actual_arrival_timestamp, delay_minutes,
       lag(stop_id) OVER run AS previous_stop_id,
       (epoch_us(actual_arrival_timestamp) - epoch_us(lag(actual_arrival_timestamp) OVER run)) / 6e7
           AS run_minutes,
       delay_minutes - lag(delay_minutes) OVER run AS delay_gain_minutes
FROM (
    FROM arrival_performance
    QUALIFY 1 = row_number() OVER (PARTITION BY trip_id, route_id, service_date, stop_sequence
                                   ORDER BY scheduled_arrival_timestamp, stop_id)
)
WINDOW run AS (PARTITION BY trip_id, route_id, service_date ORDER BY stop_sequence)
