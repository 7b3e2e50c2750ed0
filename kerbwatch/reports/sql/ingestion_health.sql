-- uses: minute_volume
SELECT *,
       date_diff('second', lag(ingestion_minute) OVER (ORDER BY ingestion_minute),
                 ingestion_minute)::INTEGER AS seconds_since_last_ingest,
       minute(ingestion_minute) = 5 AS dbt_run_expected
FROM minute_volume
