-- uses: arrival_performance
SELECT stop_id, service_date, count(*) AS arrivals,
       quantile_cont(delay_minutes, 0.75) AS p75_delay_minutes, stop_delay_iqr,
       p75_delay_minutes + 1.5 * stop_delay_iqr AS threshold_minutes
FROM arrival_performance
WHERE stop_id IS NOT NULL
GROUP BY stop_id, service_date, stop_delay_iqr
