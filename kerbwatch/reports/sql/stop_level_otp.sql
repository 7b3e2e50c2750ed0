-- uses: arrival_performance
SELECT route_id, stop_id, stop_name, stop_lat, stop_lon, count(*) AS total_arrivals,
       count(*) FILTER (delay_minutes < -1) AS early_arrivals,
       count(*) FILTER (delay_minutes BETWEEN -1 AND 5) AS on_time_arrivals,
       count(*) FILTER (delay_minutes > 5) AS late_arrivals,
       round(1e4 * on_time_arrivals / total_arrivals) / 100 AS otp_percentage,
       quantile_cont(delay_minutes, 0.5) AS median_delay_minutes
FROM arrival_performance LEFT JOIN stops USING (stop_id)
WHERE stop_id IS NOT NULL
GROUP BY route_id, stop_id, stop_name, stop_lat, stop_lon
