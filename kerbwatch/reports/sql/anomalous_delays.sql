-- uses: arrival_performance, stop_delay_spread
-- The margin, far below a microsecond, absorbs the noise of interpolating between equal delays.
SELECT trip_id, route_id, stop_id, stop_sequence, service_date, actual_arrival_timestamp,
       delay_minutes, threshold_minutes
FROM arrival_performance JOIN stop_delay_spread USING (stop_id, service_date)
WHERE delay_minutes > threshold_minutes + 1e-11
