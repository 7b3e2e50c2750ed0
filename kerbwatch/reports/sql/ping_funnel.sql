SELECT route_id, outcome, count(*) AS ping_count,
       round(1e4 * count(*) / sum(count(*)) OVER (PARTITION BY route_id)) / 100 AS share_percentage
FROM (
    SELECT route_id,
           CASE WHEN fetch_time < max(fetch_time) OVER () - INTERVAL 48 HOUR THEN 'expired'
                WHEN coalesce(latitude, 0) = 0 OR isnan(latitude)
                  OR coalesce(longitude, 0) = 0 OR isnan(longitude) THEN 'bad_position'
                WHEN trip_id = '' THEN 'no_trip'
                WHEN current_stop_sequence IS NULL THEN 'no_stop_sequence'
                ELSE 'tracked' END AS outcome
    FROM pings
)
GROUP BY route_id, outcome
