SELECT lag(live) OVER w + INTERVAL 1 MINUTE AS outage_start, live AS resumed_at,
       date_diff('minute', outage_start, live) AS missing_minutes,
       lag(vehicles) OVER w AS vehicles_before, vehicles AS vehicles_after
FROM (
    SELECT date_trunc('minute', fetch_time) AS live,
           count(DISTINCT vehicle_id) FILTER (vehicle_id <> '') AS vehicles
    FROM pings
    GROUP BY ALL
)
WINDOW w AS (ORDER BY live)
QUALIFY missing_minutes > 0
