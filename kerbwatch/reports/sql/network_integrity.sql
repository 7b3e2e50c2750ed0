SELECT problem, id, count(*) AS row_count
FROM (
    SELECT 'trip_unknown_route' AS problem, route_id AS id
    FROM trips ANTI JOIN routes USING (route_id)
    UNION ALL
    SELECT 'trip_unknown_shape', shape_id
    FROM trips
    WHERE shape_id NOT IN (SELECT shape_id FROM shape_points GROUP BY ALL HAVING count(*) >= 2)
    UNION ALL
    SELECT 'trip_repeated', trip_id FROM trips QUALIFY count(*) OVER (PARTITION BY trip_id) > 1
    UNION ALL
    SELECT 'trip_without_times', trip_id FROM trips ANTI JOIN stop_times USING (trip_id)
    UNION ALL
    SELECT 'time_unknown_trip', trip_id FROM stop_times ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'time_unknown_stop', stop_id FROM stop_times ANTI JOIN stops USING (stop_id)
    UNION ALL
    SELECT 'time_repeated', trip_id
    FROM stop_times
    QUALIFY count(*) OVER (PARTITION BY trip_id, stop_sequence) > 1
    UNION ALL
    SELECT 'ping_unknown_trip', nullif(trip_id, '') FROM pings ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'ping_unknown_route', nullif(route_id, '') FROM pings ANTI JOIN routes USING (route_id)
)
WHERE id IS NOT NULL
GROUP BY ALL
