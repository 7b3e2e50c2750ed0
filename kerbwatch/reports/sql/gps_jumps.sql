-- uses: vehicle_steps
SELECT * EXCLUDE (duration) FROM vehicle_steps WHERE distance_m > 500 AND implied_speed_mps > 45
