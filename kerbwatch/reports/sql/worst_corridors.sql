-- uses: corridor_performance
SELECT row_number() OVER (ORDER BY bottleneck_rate_percentage DESC, bottleneck_incidents DESC,
                                   route_id, shape_id, direction_id)::INTEGER AS corridor_rank,
       * EXCLUDE (route_long_name, median_speed_mps, geometry_wkt)
FROM corridor_performance
WHERE total_tracked_pings >= 30 AND bottleneck_incidents >= 1
QUALIFY corridor_rank <= 20
