-- uses: arrival_performance
SELECT ['route_day', 'route', 'day', 'network'][1 + grouping(route_id, service_date)]
           AS rollup_level,
       route_id, service_date, count(*) AS total_arrivals,
       count(*) FILTER (delay_minutes BETWEEN -1 AND 5) AS on_time_arrivals,
       round(1e4 * on_time_arrivals / total_arrivals) / 100 AS otp_percentage,
       quantile_cont(delay_minutes, 0.5) AS median_delay_minutes,
       quantile_cont(delay_minutes, 0.9) AS p90_delay_minutes
FROM arrival_performance
GROUP BY CUBE (route_id, service_date)
HAVING total_arrivals > 0
