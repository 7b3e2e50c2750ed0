-- uses: congestion_analysis
SELECT floor(200 * vehicle_lat)::INTEGER AS cell_row, floor(200 * vehicle_lon)::INTEGER AS cell_col,
       count(*) AS total_pings, count(*) FILTER (is_congestion_bottleneck) AS bottleneck_pings,
       round(1e4 * bottleneck_pings / total_pings) / 100 AS bottleneck_rate_percentage,
       count(DISTINCT route_id) FILTER (is_congestion_bottleneck AND route_id <> '') AS route_count
FROM congestion_analysis
WHERE current_stop_sequence > 1 AND abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180
GROUP BY cell_row, cell_col
HAVING bottleneck_pings > 0
