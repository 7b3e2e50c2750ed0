-- uses: trip_timeline, planned_visits
SELECT v.*, delay_minutes AS current_delay_minutes,
       v.scheduled_arrival_timestamp
           + (actual_arrival_timestamp - latest.scheduled_arrival_timestamp)
           AS estimated_arrival_timestamp
FROM planned_visits v
JOIN (
    FROM trip_timeline
    QUALIFY 1 = row_number() OVER (PARTITION BY trip_id, route_id, service_date
                                   ORDER BY actual_arrival_timestamp DESC, stop_sequence DESC)
) latest USING (trip_id, route_id, service_date)
WHERE v.stop_sequence > latest.stop_sequence
  AND actual_arrival_timestamp >= (SELECT max(fetch_time) FROM pings) - INTERVAL 10 MINUTE
