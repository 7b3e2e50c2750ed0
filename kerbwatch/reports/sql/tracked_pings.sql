-- uses: recent_pings
SELECT * FROM recent_pings WHERE trip_id <> '' AND current_stop_sequence IS NOT NULL
