-- uses: arrival_performance
-- let incoming = arrival_performance(tracked_pings=tracked_reports)
SELECT trip_id, route_id, service_date, stop_sequence, stop_id, actual_arrival_timestamp,
       min(incoming.delay_minutes) AS delay_minutes, threshold_minutes
FROM incoming
JOIN (
    SELECT stop_id,
           quantile_cont(delay_minutes, 0.75) + 1.5 * max(stop_delay_iqr) AS threshold_minutes
    FROM arrival_performance
    GROUP BY stop_id
    HAVING count(*) >= 5
) USING (stop_id)
GROUP BY ALL
HAVING min(incoming.delay_minutes) > greatest(5, threshold_minutes + 1e-11)
