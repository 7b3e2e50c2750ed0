-- Holds for coordinates of ordinary size, which DuckDB prints without an exponent.
SELECT shape_id, count(*) AS point_count,
       'LINESTRING (' || string_agg(
           regexp_replace((shape_pt_lon + 0)::VARCHAR, '\.0$', '') || ' '
               || regexp_replace((shape_pt_lat + 0)::VARCHAR, '\.0$', ''),
           ', ' ORDER BY shape_pt_sequence, shape_pt_lon, shape_pt_lat
       ) || ')' AS geometry_wkt
FROM shape_points
WHERE isfinite(shape_pt_lat) AND isfinite(shape_pt_lon)
GROUP BY shape_id
HAVING count(*) >= 2
