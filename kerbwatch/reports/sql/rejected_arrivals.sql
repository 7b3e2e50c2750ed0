-- uses: first_arrivals, timetabled_arrivals
SELECT * EXCLUDE (scheduled_arrival_timestamp),
       CASE WHEN delay_minutes IS NULL THEN 'no_time'
            WHEN delay_minutes < -30 THEN 'too_early'
            WHEN delay_minutes > 120 THEN 'too_late' END AS reason
FROM timetabled_arrivals
WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (ping_count), NULL, NULL, 'no_schedule'
FROM first_arrivals ANTI JOIN stop_times USING (trip_id, stop_sequence)
