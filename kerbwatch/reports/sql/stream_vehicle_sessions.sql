SELECT vehicle_id, min(fetch_time) AS session_start, max(fetch_time) AS session_end,
       count(*) AS ping_count, count(DISTINCT trip_id) FILTER (trip_id <> '') AS trip_count
FROM (
    SELECT *, count(*) FILTER (silence > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY vehicle_id ORDER BY fetch_time) AS session
    FROM (
        SELECT *, fetch_time - lag(fetch_time) OVER (PARTITION BY vehicle_id ORDER BY fetch_time)
                      AS silence
        FROM pings
        WHERE vehicle_id <> ''
    )
)
GROUP BY vehicle_id, session
