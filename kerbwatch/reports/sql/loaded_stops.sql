-- uses: timetable_records
SELECT cells['stop_id'] AS stop_id, cells['stop_name'] AS stop_name,
       try_cast(lat AS DOUBLE) AS stop_lat, try_cast(lon AS DOUBLE) AS stop_lon
FROM timetable_records
WHERE file_name = 'stops.txt' AND reason IS NULL
