-- uses: trip_timeline, planned_visits
SELECT v.*,
       a.delay_minutes + (b.delay_minutes - a.delay_minutes)
           * if(b.scheduled_arrival_timestamp > a.scheduled_arrival_timestamp,
                least(1, greatest(0,
                    epoch(v.scheduled_arrival_timestamp - a.scheduled_arrival_timestamp)
                    / epoch(b.scheduled_arrival_timestamp - a.scheduled_arrival_timestamp))),
                0) AS estimated_delay_minutes
FROM planned_visits v
JOIN trip_timeline a USING (trip_id, route_id, service_date)
JOIN trip_timeline b USING (trip_id, route_id, service_date)
WHERE b.stop_order = a.stop_order + 1
  AND a.stop_sequence < v.stop_sequence AND v.stop_sequence < b.stop_sequence
