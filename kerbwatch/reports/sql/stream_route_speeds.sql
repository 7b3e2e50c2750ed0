-- uses: all_tracked_pings
SELECT route_id, window_start, count(*) AS ping_count, avg(vehicle_speed_mps) AS avg_speed_mps,
       count(*) FILTER (vehicle_speed_mps <= 2.2) AS slow_pings
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ping_timestamp) - to_minutes(unnest([0, 5, 10]))
                  AS window_start
    FROM all_tracked_pings
    WHERE vehicle_speed_mps IS NOT NULL
)
GROUP BY ALL
