-- uses: congestion_analysis, otp_hourly, corridor_performance, ingestion_health
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'congestion_analysis' AS model, unnest(['not_null', 'accepted_values']) AS check_name,
           unnest(['vehicle_id', 'is_congestion_bottleneck']) AS column_name,
           count(*) AS rows_checked,
           unnest([count(*) - count(vehicle_id),
                   count(*) FILTER (is_congestion_bottleneck NOT IN (true, false))]) AS failures
    FROM congestion_analysis
    UNION ALL
    SELECT 'otp_hourly', unnest(['not_null', 'not_null', 'not_null', 'range_0_100', 'range_0_100']),
           unnest(['performance_hour', 'congestion_rate', 'otp_percentage', 'congestion_rate',
                   'otp_percentage']),
           count(*),
           unnest([count(*) - count(performance_hour), count(*) - count(congestion_rate),
                   count(*) - count(otp_percentage),
                   count(*) FILTER (congestion_rate < 0 OR congestion_rate > 100),
                   count(*) FILTER (otp_percentage < 0 OR otp_percentage > 100)])
    FROM otp_hourly
    UNION ALL
    SELECT 'corridor_performance', unnest(['not_null', 'not_null', 'unique']),
           unnest(['shape_id', 'geometry_wkt', 'geometry_wkt']), count(*),
           unnest([count(*) - count(shape_id), count(*) - count(geometry_wkt),
                   count(DISTINCT geometry_wkt) FILTER (sharing > 1)])
    FROM (SELECT *, count(*) OVER (PARTITION BY geometry_wkt) AS sharing FROM corridor_performance)
    UNION ALL
    SELECT 'ingestion_health', 'not_null', 'ingestion_minute', count(*),
           count(*) - count(ingestion_minute)
    FROM ingestion_health
)
