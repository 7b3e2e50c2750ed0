SELECT trip_id, stop_id, stop_sequence,
       seconds[1] AS arrival_seconds, seconds[2] AS departure_seconds
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(clock, ' *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *')
                 THEN 3600 * split_part(clock, ':', 1)::INTEGER
                      + 60 * split_part(clock, ':', 2)::INTEGER
                      + split_part(clock, ':', 3)::INTEGER END
            FOR clock IN [arrival_time, departure_time]] AS seconds
    FROM stop_times
)
