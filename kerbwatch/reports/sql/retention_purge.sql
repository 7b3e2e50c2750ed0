SELECT fetch_time::DATE AS ping_date,
       count(*) FILTER (NOT kept) AS rows_purged,
       count(*) FILTER (kept) AS rows_kept,
       min(fetch_time) FILTER (kept) AS oldest_kept
FROM (SELECT *, fetch_time >= max(fetch_time) OVER () - INTERVAL 48 HOUR AS kept FROM pings)
GROUP BY ALL
