-- uses: tracked_pings
SELECT trip_id, route_id, current_stop_sequence AS stop_sequence,
       timezone('America/Los_Angeles', timezone('UTC', ping_timestamp))::DATE AS service_date,
       min(ping_timestamp) AS actual_arrival_timestamp, count(*) AS ping_count
FROM tracked_pings
GROUP BY ALL
