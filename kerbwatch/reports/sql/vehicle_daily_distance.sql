-- uses: vehicle_steps
SELECT vehicle_id, timezone('America/Los_Angeles', timezone('UTC', to_time))::DATE AS service_date,
       count(*) AS step_count, sum(distance_m) / 1000 AS distance_km,
       sum(duration) / 3600 AS operating_hours
FROM vehicle_steps
WHERE duration <= 600 AND implied_speed_mps <= 45
GROUP BY ALL
