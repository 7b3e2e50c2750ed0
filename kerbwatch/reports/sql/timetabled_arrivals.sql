-- uses: first_arrivals, scheduled_stop_times
SELECT trip_id, route_id, stop_sequence, service_date, actual_arrival_timestamp,
       timezone('UTC', timezone('America/Los_Angeles', service_date + to_seconds(arrival_seconds)))
           AS scheduled_arrival_timestamp,
       stop_id,
       (epoch_us(actual_arrival_timestamp) - epoch_us(scheduled_arrival_timestamp)) / 6e7
           AS delay_minutes
FROM first_arrivals JOIN scheduled_stop_times USING (trip_id, stop_sequence)
