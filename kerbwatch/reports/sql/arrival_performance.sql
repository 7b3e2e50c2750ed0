-- uses: timetabled_arrivals
SELECT *,
       (epoch_us(actual_arrival_timestamp) - epoch_us(lag(actual_arrival_timestamp) OVER queue))
           / 6e7 AS actual_headway_minutes,
       if(stop_id IS NULL, 0, quantile_cont(delay_minutes, 0.75) OVER at_stop
                              - quantile_cont(delay_minutes, 0.25) OVER at_stop) AS stop_delay_iqr
FROM timetabled_arrivals
WHERE delay_minutes >= -30 AND delay_minutes <= 120
WINDOW at_stop AS (PARTITION BY stop_id),
       queue AS (PARTITION BY route_id, stop_id, service_date
                 ORDER BY actual_arrival_timestamp, trip_id, stop_sequence,
                          scheduled_arrival_timestamp)
