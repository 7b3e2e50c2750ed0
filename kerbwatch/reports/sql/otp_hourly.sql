-- uses: arrival_performance, anomalous_delays, congestion_hourly
WITH scored AS (
    SELECT date_trunc('hour', actual_arrival_timestamp) AS performance_hour, service_date, route_id,
           count(*) AS arrived, count(*) FILTER (delay_minutes BETWEEN -1 AND 5) AS punctual,
           quantile_cont(round(delay_minutes * 6e7), 0.5) AS median_micros
    FROM arrival_performance
    GROUP BY ALL
), extreme AS (
    SELECT date_trunc('hour', actual_arrival_timestamp) AS performance_hour, service_date, route_id,
           count(*) AS anomalies
    FROM anomalous_delays
    GROUP BY ALL
)
SELECT performance_hour, service_date, route_id, route_short_name, arrived AS total_arrivals,
       punctual AS on_time_arrivals, coalesce(anomalies, 0) AS anomalous_delay_count,
       round(median_micros / 6e5) / 100 AS median_delay_minutes,
       round(1e4 * punctual / arrived) / 100 AS otp_percentage, congestion_rate
FROM scored
LEFT JOIN extreme USING (performance_hour, service_date, route_id)
LEFT JOIN routes USING (route_id)
LEFT JOIN (SELECT congestion_hour AS performance_hour, * FROM congestion_hourly)
    USING (performance_hour, route_id)
