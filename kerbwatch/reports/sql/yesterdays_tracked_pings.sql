-- uses: all_tracked_pings
SELECT *
FROM all_tracked_pings
WHERE (SELECT max(fetch_time) FROM pings)
      BETWEEN ping_timestamp + INTERVAL 24 HOUR AND ping_timestamp + INTERVAL 72 HOUR
