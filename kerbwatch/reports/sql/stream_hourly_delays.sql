-- let tracked_pings = all_tracked_pings
-- uses: hourly_delays
SELECT * FROM hourly_delays
