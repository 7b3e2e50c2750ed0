-- uses: timetable_records
SELECT cells['trip_id'] AS trip_id, cells['route_id'] AS route_id, cells['shape_id'] AS shape_id,
       try_cast(whole AS INTEGER) AS direction_id
FROM timetable_records
WHERE file_name = 'trips.txt' AND reason IS NULL
