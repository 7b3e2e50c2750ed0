SELECT frame_id, fetch_time,
       coalesce(item.vehicle.vehicle.id, '') AS vehicle_id,
       coalesce(item.vehicle.trip.trip_id, '') AS trip_id,
       coalesce(item.vehicle.trip.route_id, '') AS route_id,
       item.vehicle.position.latitude, item.vehicle.position.longitude,
       item.vehicle.position.bearing, item.vehicle.position.speed,
       item.vehicle.current_stop_sequence
FROM (
    SELECT frame_id, fetch_time, unnest(entity) AS item
    FROM (SELECT DISTINCT ON (frame_id) * FROM feed_frames WHERE status_code = 200)
)
WHERE item.vehicle IS NOT NULL
