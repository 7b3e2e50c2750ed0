-- uses: trip_timeline, scheduled_stop_times
SELECT trip_id, route_id, service_date, stop_sequence, stop_id,
       timezone('UTC', timezone('America/Los_Angeles', service_date + to_seconds(arrival_seconds)))
           AS scheduled_arrival_timestamp
FROM (SELECT DISTINCT trip_id, route_id, service_date FROM trip_timeline)
JOIN scheduled_stop_times USING (trip_id)
WHERE arrival_seconds IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY trip_id, route_id, service_date, stop_sequence
                               ORDER BY scheduled_arrival_timestamp, stop_id)
