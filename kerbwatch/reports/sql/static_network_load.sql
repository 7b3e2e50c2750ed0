-- uses: loaded_stops, loaded_routes, loaded_trips, loaded_stop_times
-- let loaded_shapes = shape_lines(shape_points=loaded_shape_points)
SELECT 'stops' AS table_name, * FROM loaded_stops
UNION ALL BY NAME SELECT 'routes' AS table_name, * FROM loaded_routes
UNION ALL BY NAME SELECT 'trips' AS table_name, * FROM loaded_trips
UNION ALL BY NAME SELECT 'stop_times' AS table_name, * FROM loaded_stop_times
UNION ALL BY NAME SELECT 'shapes' AS table_name, shape_id, geometry_wkt FROM loaded_shapes
