-- uses: otp_hourly, corridor_performance, ingestion_health, quality_report
SELECT mart, row_count, coalesce(total, 0)::BIGINT AS total,
       (SELECT count(*) FROM quality_report WHERE model = mart AND NOT passed) AS failed_checks
FROM (
    SELECT 'otp_hourly' AS mart, count(*) AS row_count, sum(total_arrivals) AS total FROM otp_hourly
    UNION ALL
    SELECT 'corridor_performance', count(*), sum(total_tracked_pings) FROM corridor_performance
    UNION ALL
    SELECT 'ingestion_health', count(*), sum(records_ingested) FROM ingestion_health
)
