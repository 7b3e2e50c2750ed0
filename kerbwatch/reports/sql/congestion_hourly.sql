-- uses: congestion_analysis
SELECT date_trunc('hour', local_ping_timestamp) AS congestion_hour, route_id,
       count(*) AS total_pings, count(*) FILTER (is_congestion_bottleneck) AS bottleneck_pings,
       round(1e4 * bottleneck_pings / total_pings) / 100 AS congestion_rate
FROM congestion_analysis
GROUP BY congestion_hour, route_id
