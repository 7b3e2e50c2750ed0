-- uses: timetable_fields, schedule_file_rejects, static_network_load, shape_lines
WITH layouts(table_name, needed, rows_before) AS (
    VALUES ('stops', ['stop_id', 'stop_lat', 'stop_lon'], (SELECT count(*) FROM stops)),
           ('routes', ['route_id'], (SELECT count(*) FROM routes)),
           ('trips', ['trip_id', 'route_id', 'shape_id'], (SELECT count(*) FROM trips)),
           ('stop_times', ['trip_id', 'stop_sequence', 'stop_id'],
            (SELECT count(*) FROM stop_times)),
           ('shapes', ['shape_id', 'shape_pt_sequence', 'shape_pt_lat', 'shape_pt_lon'],
            (SELECT count(*) FROM shape_lines))
), files AS (
    SELECT *, table_name || '.txt' AS file_name
    FROM (SELECT DISTINCT package_id FROM schedule_lines), layouts
), judged AS (
    SELECT files.*,
           CASE WHEN present IS NULL THEN 'missing'
                WHEN list_has_all(header.fields, needed) THEN 'ok'
                ELSE 'bad_header' END AS status
    FROM files
    LEFT JOIN (SELECT DISTINCT package_id, file_name, true AS present FROM schedule_lines)
        USING (package_id, file_name)
    LEFT JOIN (FROM timetable_fields WHERE line_no = 1) header USING (package_id, file_name)
)
SELECT package_id, file_name, status, coalesce(rejects, 0) AS rejected_lines,
       bool_and(status = 'ok') OVER () AS published,
       rows_before, if(published, coalesce(loaded, 0), rows_before) AS rows_after
FROM judged
LEFT JOIN (SELECT package_id, file_name, count(*) AS rejects FROM schedule_file_rejects GROUP BY ALL)
    USING (package_id, file_name)
LEFT JOIN (SELECT table_name, count(*) AS loaded FROM static_network_load GROUP BY ALL)
    USING (table_name)
