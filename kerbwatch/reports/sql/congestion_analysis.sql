-- uses: routed_pings, segment_speed_stats
SELECT ping_timestamp AS local_ping_timestamp, trip_id, p.route_id,
       p.* EXCLUDE (ping_timestamp, trip_id, route_id),
       avg_speed_mps AS segment_avg_speed_mps, stddev_speed AS segment_stddev_speed,
       if(stddev_speed > 0, round((vehicle_speed_mps - avg_speed_mps) / stddev_speed, 9), 0)
           AS speed_z_score,
       (vehicle_speed_mps <= 2.2 AND speed_z_score < -1.5) IS TRUE AS is_congestion_bottleneck
FROM routed_pings p
JOIN segment_speed_stats s
  ON s.route_id = p.route_id AND s.direction_id IS NOT DISTINCT FROM p.direction_id
 AND s.current_stop_sequence = p.current_stop_sequence
