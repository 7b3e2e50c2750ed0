-- uses: timetable_records
SELECT package_id, file_name, line_no, reason, line_text
FROM timetable_records
WHERE reason IS NOT NULL
