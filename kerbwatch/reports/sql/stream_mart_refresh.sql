-- uses: otp_hourly
SELECT * FROM otp_hourly
