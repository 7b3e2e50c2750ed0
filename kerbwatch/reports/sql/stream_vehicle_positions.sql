-- uses: clean_pings
SELECT vehicle_id, fetch_time, trip_id, route_id, latitude, longitude, speed
FROM clean_pings
WHERE vehicle_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY fetch_time DESC, trip_id, route_id, latitude, longitude, speed
)
