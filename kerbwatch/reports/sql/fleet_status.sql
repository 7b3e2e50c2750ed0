-- uses: tracked_pings, arrival_performance
SELECT vehicle_id, ping_timestamp, trip_id, route_id, route_short_name, current_stop_sequence,
       vehicle_lat, vehicle_lon,
       ping_timestamp >= (SELECT max(fetch_time) FROM pings) - INTERVAL 5 MINUTE AS is_active,
       (SELECT min(a.delay_minutes)
        FROM arrival_performance a
        WHERE a.trip_id = p.trip_id AND a.route_id = p.route_id
          AND a.stop_sequence = p.current_stop_sequence AND a.service_date = p.service_date
       ) AS delay_minutes
FROM (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', ping_timestamp))::DATE AS service_date
    FROM tracked_pings
    WHERE vehicle_id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id
                                   ORDER BY ping_timestamp DESC, trip_id, route_id,
                                            current_stop_sequence, vehicle_lat, vehicle_lon)
) p
LEFT JOIN routes USING (route_id)
