-- uses: tracked_pings
SELECT date_trunc('minute', ping_timestamp) AS ingestion_minute, count(*) AS records_ingested,
       count(DISTINCT vehicle_id) AS active_reporting_vehicles,
       max(ping_timestamp) AS latest_ping_in_minute
FROM tracked_pings
GROUP BY ALL
