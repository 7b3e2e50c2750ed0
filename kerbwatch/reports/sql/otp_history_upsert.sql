-- uses: otp_hourly
-- let yesterday = otp_hourly(tracked_pings=yesterdays_tracked_pings)
SELECT *
FROM (
    SELECT *, (SELECT max(fetch_time) FROM pings) AS computed_as_of FROM otp_hourly
    UNION ALL
    SELECT *, (SELECT max(fetch_time) FROM pings) - INTERVAL 24 HOUR FROM yesterday
)
WHERE performance_hour >= computed_as_of - INTERVAL 48 HOUR
QUALIFY computed_as_of
        = max(computed_as_of) OVER (PARTITION BY performance_hour, service_date, route_id)
