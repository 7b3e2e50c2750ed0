-- let pings = realtime_ingest
-- uses: system_kpis, fleet_status, stop_level_otp, daily_congestion_trend
SELECT 'system_kpis' AS panel, * FROM system_kpis
UNION ALL BY NAME SELECT 'fleet_status' AS panel, * FROM fleet_status
UNION ALL BY NAME SELECT 'stop_level_otp' AS panel, * FROM stop_level_otp
UNION ALL BY NAME SELECT 'daily_congestion_trend' AS panel, * FROM daily_congestion_trend
