-- uses: tracked_pings
WITH pieces AS (
    SELECT shape_id, lag(shape_pt_lat) OVER w AS lat0, lag(shape_pt_lon) OVER w AS lon0,
           shape_pt_lat AS lat1, shape_pt_lon AS lon1
    FROM shape_points
    WHERE isfinite(shape_pt_lat) AND isfinite(shape_pt_lon)
    WINDOW w AS (PARTITION BY shape_id ORDER BY shape_pt_sequence, shape_pt_lon, shape_pt_lat)
    QUALIFY lat0 IS NOT NULL
), measured AS (
    SELECT vehicle_id, ping_timestamp, trip_id, vehicle_lat, vehicle_lon,
           111195 * cos(radians(vehicle_lat)) AS east,
           (lon0 - vehicle_lon) * east AS x, (lat0 - vehicle_lat) * 111195 AS y,
           (lon1 - lon0) * east AS dx, (lat1 - lat0) * 111195 AS dy,
           if(dx = 0 AND dy = 0, 0,
              least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
    FROM tracked_pings JOIN trips USING (trip_id) JOIN pieces USING (shape_id)
    WHERE abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180
)
SELECT vehicle_id, ping_timestamp, trip_id, vehicle_lat, vehicle_lon,
       min(sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2)) AS distance_m
FROM measured
GROUP BY ALL
HAVING distance_m > 100
