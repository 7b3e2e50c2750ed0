-- uses: typed_pings
SELECT * FROM typed_pings WHERE trip_id <> '' AND current_stop_sequence IS NOT NULL
