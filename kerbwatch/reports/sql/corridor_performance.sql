-- uses: congestion_analysis, shape_lines
SELECT corridors.*, geometry_wkt
FROM (
    SELECT route_id, route_short_name, route_long_name, shape_id, direction_id,
           count(*) AS total_tracked_pings,
           count(*) FILTER (is_congestion_bottleneck) AS bottleneck_incidents,
           round(1e4 * bottleneck_incidents / count(*)) / 100 AS bottleneck_rate_percentage,
           quantile_cont(vehicle_speed_mps, 0.5) AS median_speed_mps,
           quantile_cont(vehicle_speed_mps, 0.15) AS worst_case_speed_mps
    FROM congestion_analysis
    WHERE current_stop_sequence > 1
    GROUP BY route_id, route_short_name, route_long_name, shape_id, direction_id
) corridors
JOIN shape_lines USING (shape_id)
