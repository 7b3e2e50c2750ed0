-- uses: tracked_pings
WITH assigned AS (
    SELECT stop_id, stop_name, vehicle_speed_mps,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(stop_lat - vehicle_lat) / 2) ** 2
               + cos(radians(vehicle_lat)) * cos(radians(stop_lat))
                 * sin(radians(stop_lon - vehicle_lon) / 2) ** 2))) AS metres
    FROM (
        SELECT *, row_number() OVER () AS ping
        FROM tracked_pings
        WHERE abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180
    )
    JOIN stops ON stop_lat BETWEEN vehicle_lat - 0.001 AND vehicle_lat + 0.001
    WHERE stop_lat <> 0 AND stop_lon <> 0 AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
      AND metres <= 100
    QUALIFY row_number() OVER (PARTITION BY ping ORDER BY metres, stop_id) = 1
)
SELECT stop_id, stop_name, count(*) AS ping_count,
       count(*) FILTER (vehicle_speed_mps <= 2.2) AS slow_pings,
       quantile_cont(vehicle_speed_mps, 0.5) AS median_speed_mps
FROM assigned
GROUP BY ALL
