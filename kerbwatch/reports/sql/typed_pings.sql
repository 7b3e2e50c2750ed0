-- uses: clean_pings
SELECT fetch_time AS ping_timestamp, vehicle_id, trip_id, route_id,
       latitude AS vehicle_lat, longitude AS vehicle_lon,
       CASE WHEN isfinite(bearing) THEN bearing END AS vehicle_bearing,
       CASE WHEN isfinite(speed) THEN speed END AS vehicle_speed_mps,
       current_stop_sequence
FROM clean_pings
