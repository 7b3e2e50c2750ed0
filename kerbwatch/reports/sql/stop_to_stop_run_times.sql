-- uses: trip_timeline
SELECT route_id, previous_stop_id AS from_stop_id, stop_id AS to_stop_id, count(*) AS hops,
       quantile_cont(run_minutes, 0.5) AS median_run_minutes,
       quantile_cont(run_minutes, 0.9) AS p90_run_minutes,
       quantile_cont(delay_gain_minutes, 0.5) AS median_delay_gain_minutes
FROM trip_timeline
WHERE stop_id <> previous_stop_id AND run_minutes > 0
GROUP BY ALL
