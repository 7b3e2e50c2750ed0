-- uses: scheduled_stop_times
WITH running AS (
    SELECT service_id, service_date FROM calendar_dates WHERE exception_type = 1
    EXCEPT
    SELECT service_id, service_date FROM calendar_dates WHERE exception_type = 2
), planned AS (
    SELECT trip_id, route_id, service_date,
           timezone('UTC', timezone('America/Los_Angeles',
                                    service_date + to_seconds(min(arrival_seconds)))) AS starts,
           timezone('UTC', timezone('America/Los_Angeles',
                                    service_date + to_seconds(max(arrival_seconds)))) AS ends
    FROM trips JOIN running USING (service_id) JOIN scheduled_stop_times USING (trip_id)
    GROUP BY trip_id, route_id, service_date
), judged AS (
    SELECT *, EXISTS (
        FROM pings
        WHERE pings.trip_id = planned.trip_id
          AND fetch_time BETWEEN starts - INTERVAL 30 MINUTE AND ends + INTERVAL 120 MINUTE
    ) AS ran
    FROM planned
    WHERE starts >= (SELECT max(fetch_time) FROM pings) - INTERVAL 48 HOUR
      AND ends <= (SELECT max(fetch_time) FROM pings)
)
SELECT route_id, service_date, count(*) AS planned_runs, count(*) FILTER (NOT ran) AS missed_runs,
       round(1e4 * count(*) FILTER (ran) / count(*)) / 100 AS delivered_percentage
FROM judged
GROUP BY ALL
