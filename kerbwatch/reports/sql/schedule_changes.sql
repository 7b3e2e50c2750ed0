-- uses: scheduled_stop_times
-- let coming = scheduled_stop_times(stop_times=loaded_stop_times)
SELECT trip_id,
       CASE WHEN trip_id NOT IN (SELECT trip_id FROM scheduled_stop_times) THEN 'added'
            WHEN trip_id NOT IN (SELECT trip_id FROM coming) THEN 'removed'
            ELSE 'changed' END AS change_type,
       count(*) FILTER (is_old) AS calls_removed, count(*) FILTER (NOT is_old) AS calls_added
FROM (
    SELECT trip_id, true AS is_old FROM (FROM scheduled_stop_times EXCEPT FROM coming)
    UNION ALL
    SELECT trip_id, false FROM (FROM coming EXCEPT FROM scheduled_stop_times)
)
GROUP BY trip_id
