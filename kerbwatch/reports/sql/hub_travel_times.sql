-- uses: arrival_performance, stop_to_stop_run_times
WITH RECURSIVE hubs AS (
    SELECT stop_id
    FROM arrival_performance
    WHERE stop_id IS NOT NULL AND route_id <> ''
    GROUP BY stop_id
    HAVING count(DISTINCT route_id) >= 4
), reached(stop_id, minutes) USING KEY (stop_id) AS (
    SELECT stop_id, 0::DOUBLE FROM hubs
    UNION ALL
    SELECT to_stop_id, min(reached.minutes + median_run_minutes)
    FROM reached
    JOIN stop_to_stop_run_times ON from_stop_id = reached.stop_id
    LEFT JOIN recurring.reached known ON known.stop_id = to_stop_id
    WHERE known.minutes IS NULL OR reached.minutes + median_run_minutes < known.minutes
    GROUP BY to_stop_id
)
SELECT stop_id, stop_id IN (FROM hubs) AS is_hub, minutes AS minutes_from_hub FROM reached
