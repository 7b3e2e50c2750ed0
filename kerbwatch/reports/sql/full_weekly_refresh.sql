-- let routes = loaded_routes
-- let trips = loaded_trips
-- let shape_points = loaded_shape_points
-- uses: corridor_performance
SELECT * FROM corridor_performance
