-- uses: arrival_performance
SELECT route_id, stop_id, count(gap) AS headway_count, avg(gap) AS mean_headway_minutes,
       max(gap) AS max_headway_minutes,
       round(stddev_pop(gap) / nullif(avg(gap), 0), 6) AS headway_cv,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_minutes
FROM (SELECT *, actual_headway_minutes AS gap FROM arrival_performance WHERE stop_id IS NOT NULL)
GROUP BY ALL
HAVING headway_count >= 2
