-- uses: timetable_records
SELECT cells['trip_id'] AS trip_id, cells['arrival_time'] AS arrival_time,
       cells['departure_time'] AS departure_time, cells['stop_id'] AS stop_id,
       try_cast(whole AS INTEGER) AS stop_sequence
FROM timetable_records
WHERE file_name = 'stop_times.txt' AND reason IS NULL
