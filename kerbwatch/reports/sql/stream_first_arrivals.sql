-- let tracked_pings = all_tracked_pings
-- uses: first_arrivals
SELECT * EXCLUDE (ping_count) FROM first_arrivals
