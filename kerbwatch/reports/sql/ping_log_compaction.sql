SELECT *, count(*) OVER (PARTITION BY vehicle_id, fetch_time) AS copies
FROM pings
WHERE vehicle_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id, fetch_time
    ORDER BY coalesce(latitude = 0 OR longitude = 0 OR isnan(latitude) OR isnan(longitude), true),
             trip_id, route_id, current_stop_sequence, latitude, longitude, speed, bearing
)
UNION ALL
SELECT *, count(*) FROM pings WHERE vehicle_id = '' GROUP BY ALL
