-- let reports = all_tracked_pings(pings=flatten_feed)
SELECT * FROM reports
