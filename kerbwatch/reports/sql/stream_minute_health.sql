-- let tracked_pings = all_tracked_pings
-- uses: minute_volume
SELECT * FROM minute_volume
