-- uses: first_arrivals, scheduled_stop_times
SELECT trip_id, route_id, stop_sequence, service_date - 1 AS operating_date, stop_id,
       actual_arrival_timestamp,
       timezone('UTC',
                timezone('America/Los_Angeles', operating_date + to_seconds(arrival_seconds)))
           AS scheduled_arrival_timestamp,
       (epoch_us(actual_arrival_timestamp) - epoch_us(scheduled_arrival_timestamp)) / 6e7
           AS delay_minutes,
       delay_minutes BETWEEN -1 AND 5 AS is_on_time
FROM first_arrivals JOIN scheduled_stop_times USING (trip_id, stop_sequence)
WHERE delay_minutes >= -30 AND delay_minutes <= 120
