-- uses: timetable_records
SELECT cells['route_id'] AS route_id, cells['route_short_name'] AS route_short_name,
       cells['route_long_name'] AS route_long_name, try_cast(whole AS INTEGER) AS route_type
FROM timetable_records
WHERE file_name = 'routes.txt' AND reason IS NULL
