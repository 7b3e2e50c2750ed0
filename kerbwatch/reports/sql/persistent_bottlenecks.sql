-- uses: congestion_analysis
WITH under_way AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', local_ping_timestamp)) AS wall_clock,
           count(*) OVER (PARTITION BY route_id, direction_id, current_stop_sequence) AS total_pings
    FROM congestion_analysis
    WHERE current_stop_sequence > 1
), flagged AS (
    SELECT *, count(*) OVER (PARTITION BY route_id, direction_id, current_stop_sequence,
                                          hour(wall_clock)) AS in_hour
    FROM under_way
    WHERE is_congestion_bottleneck
)
SELECT route_id, direction_id, current_stop_sequence, total_pings, count(*) AS bottleneck_pings,
       count(DISTINCT wall_clock::DATE) AS days_affected,
       count(DISTINCT date_trunc('hour', local_ping_timestamp)) AS hours_affected,
       first(hour(wall_clock) ORDER BY in_hour DESC, hour(wall_clock))::INTEGER AS worst_local_hour,
       quantile_cont(vehicle_lat, 0.5) AS center_lat, quantile_cont(vehicle_lon, 0.5) AS center_lon
FROM flagged
GROUP BY ALL
HAVING days_affected >= 2
