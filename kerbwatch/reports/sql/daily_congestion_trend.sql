-- uses: congestion_analysis
SELECT *, 1 = row_number() OVER (PARTITION BY service_date
                                 ORDER BY congestion_rate DESC, local_hour) AS is_peak
FROM (
    SELECT wall_clock::DATE AS service_date, hour(wall_clock)::INTEGER AS local_hour,
           count(*) AS total_pings, count(*) FILTER (is_congestion_bottleneck) AS bottleneck_pings,
           round(1e4 * bottleneck_pings / total_pings) / 100 AS congestion_rate,
           quantile_cont(vehicle_speed_mps, 0.5) AS median_speed_mps
    FROM (
        SELECT *,
               timezone('America/Los_Angeles', timezone('UTC', local_ping_timestamp)) AS wall_clock
        FROM congestion_analysis
    )
    GROUP BY service_date, local_hour
)
