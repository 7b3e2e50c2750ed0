-- uses: tracked_pings, trip_paths, named_routes
SELECT tracked_pings.*, shape_id, direction_id, route_short_name, route_long_name
FROM tracked_pings LEFT JOIN trip_paths USING (trip_id) LEFT JOIN named_routes USING (route_id)
