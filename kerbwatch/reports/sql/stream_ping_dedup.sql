SELECT DISTINCT * FROM pings
