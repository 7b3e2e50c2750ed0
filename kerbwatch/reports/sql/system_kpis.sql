-- uses: tracked_pings, congestion_analysis, otp_hourly
WITH recent AS (
    SELECT *, abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180 AS on_earth
    FROM tracked_pings
    WHERE ping_timestamp >= (SELECT max(fetch_time) FROM pings) - INTERVAL 5 MINUTE
)
SELECT (SELECT max(fetch_time) FROM pings) AS as_of,
       (SELECT count(*) FROM tracked_pings) AS ping_count,
       (SELECT count(DISTINCT vehicle_id) FROM recent WHERE vehicle_id <> '') AS active_vehicles,
       (SELECT avg(vehicle_lat) FROM recent WHERE on_earth) AS mean_lat,
       (SELECT avg(vehicle_lon) FROM recent WHERE on_earth) AS mean_lon,
       (SELECT count(*) FROM congestion_analysis WHERE is_congestion_bottleneck)
           AS bottleneck_pings,
       coalesce(sum(h.total_arrivals), 0)::BIGINT AS total_arrivals,
       coalesce(sum(h.anomalous_delay_count), 0)::BIGINT AS anomalous_delay_count,
       round(1e4 * sum(h.on_time_arrivals) / sum(h.total_arrivals)) / 100 AS otp_percentage
FROM otp_hourly h
