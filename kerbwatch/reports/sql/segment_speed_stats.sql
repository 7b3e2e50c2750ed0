-- uses: routed_pings
SELECT route_id, direction_id, current_stop_sequence, count(*) AS ping_count,
       count(vehicle_speed_mps) AS speed_count, avg(vehicle_speed_mps) AS avg_speed_mps,
       stddev_samp(vehicle_speed_mps) * sign(count(DISTINCT vehicle_speed_mps) - 1) AS stddev_speed
FROM routed_pings
GROUP BY ALL
