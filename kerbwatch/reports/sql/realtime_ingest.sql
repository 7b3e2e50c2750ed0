-- uses: located_reports
SELECT *
FROM (SELECT * FROM main.pings UNION ALL SELECT * EXCLUDE (frame_id) FROM located_reports)
QUALIFY fetch_time >= max(fetch_time) OVER () - INTERVAL 48 HOUR
     OR NOT EXISTS (FROM located_reports)
