-- uses: typed_pings
SELECT *
FROM typed_pings
WHERE ping_timestamp >= (SELECT max(fetch_time) FROM pings) - INTERVAL 48 HOUR
