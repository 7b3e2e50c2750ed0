-- uses: timetable_fields
-- Each data line of the five network files, with the text of every loaded column.
WITH layouts(file_name, wanted) AS (
    VALUES ('stops.txt', ['stop_id', 'stop_name', 'stop_lat', 'stop_lon']),
           ('routes.txt', ['route_id', 'route_short_name', 'route_long_name', 'route_type']),
           ('trips.txt', ['trip_id', 'route_id', 'shape_id', 'direction_id']),
           ('stop_times.txt',
            ['trip_id', 'arrival_time', 'departure_time', 'stop_id', 'stop_sequence']),
           ('shapes.txt', ['shape_id', 'shape_pt_sequence', 'shape_pt_lat', 'shape_pt_lon'])
), records AS (
    SELECT package_id, file_name, line.line_no, line.line_text,
           len(line.fields) = len(header.fields) AS fits,
           map(wanted, [nullif(line.fields[list_position(header.fields, name)], '')
                        FOR name IN wanted]) AS cells,
           nullif(trim(coalesce(cells['route_type'], cells['direction_id'], cells['stop_sequence'],
                                cells['shape_pt_sequence']), ' '), '') AS whole,
           nullif(trim(coalesce(cells['stop_lat'], cells['shape_pt_lat']), ' '), '') AS lat,
           nullif(trim(coalesce(cells['stop_lon'], cells['shape_pt_lon']), ' '), '') AS lon
    FROM timetable_fields line
    JOIN layouts USING (file_name)
    LEFT JOIN (FROM timetable_fields WHERE line_no = 1) header USING (package_id, file_name)
    WHERE line.line_no > 1
)
SELECT *,
       CASE WHEN fits IS NOT TRUE THEN 'bad_fields'
            WHEN NOT (regexp_full_match(whole, '[+-]?[0-9]+')
                      AND (whole IS NULL OR try_cast(whole AS INTEGER) IS NOT NULL))
              OR list_bool_or([
                     NOT (regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND coalesce(isfinite(try_cast(x AS DOUBLE)), x IS NULL))
                     FOR x IN [lat, lon]]) THEN 'bad_number'
            WHEN map_values(cells)[1] IS NULL
              OR file_name IN ('stop_times.txt', 'shapes.txt') AND whole IS NULL
              OR file_name = 'shapes.txt' AND (lat IS NULL OR lon IS NULL) THEN 'missing_value'
       END AS reason
FROM records
