-- uses: clean_pings
SELECT vehicle_id, lag(fetch_time) OVER w AS from_time, fetch_time AS to_time,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
           + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
             * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS distance_m,
       (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS duration,
       distance_m / duration AS implied_speed_mps
FROM (
    FROM clean_pings
    WHERE vehicle_id <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id, fetch_time ORDER BY latitude, longitude)
)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY fetch_time)
QUALIFY from_time IS NOT NULL
