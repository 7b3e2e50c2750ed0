SELECT trip_id, shape_id, direction_id
FROM trips
WHERE trip_id <> '' AND shape_id IS NOT NULL
GROUP BY ALL
