-- uses: arrival_performance
SELECT date_trunc('hour', actual_arrival_timestamp) AS performance_hour, route_id,
       count(*) AS total_arrivals,
       count(*) FILTER (delay_minutes BETWEEN -1 AND 5) AS on_time_arrivals,
       quantile_cont(delay_minutes, 0.5) AS median_delay_minutes
FROM arrival_performance
GROUP BY ALL
