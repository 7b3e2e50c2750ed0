-- uses: tracked_reports, trip_paths, segment_speed_stats
SELECT DISTINCT ping_timestamp AS fetch_time, vehicle_id, trip_id, s.route_id, s.direction_id,
       s.current_stop_sequence, vehicle_speed_mps AS speed,
       round((vehicle_speed_mps - avg_speed_mps) / stddev_speed, 9) AS speed_z_score
FROM tracked_reports r
LEFT JOIN trip_paths t USING (trip_id)
JOIN segment_speed_stats s
  ON s.route_id = r.route_id AND s.direction_id IS NOT DISTINCT FROM t.direction_id
 AND s.current_stop_sequence = r.current_stop_sequence
WHERE vehicle_speed_mps <= 2.2 AND stddev_speed > 0 AND speed_z_score < -1.5
