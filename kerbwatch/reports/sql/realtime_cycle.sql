-- let pings = realtime_ingest
-- uses: otp_hourly
SELECT * FROM otp_hourly
