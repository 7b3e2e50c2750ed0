-- uses: timetable_records
SELECT cells['shape_id'] AS shape_id, try_cast(whole AS INTEGER) AS shape_pt_sequence,
       try_cast(lat AS DOUBLE) AS shape_pt_lat, try_cast(lon AS DOUBLE) AS shape_pt_lon
FROM timetable_records
WHERE file_name = 'shapes.txt' AND reason IS NULL
