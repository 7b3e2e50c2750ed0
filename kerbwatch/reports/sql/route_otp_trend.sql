-- uses: hourly_delays
SELECT h.route_id, h.performance_hour, h.total_arrivals,
       round(1e4 * h.on_time_arrivals / h.total_arrivals) / 100 AS otp_percentage,
       round(1e4 * sum(p.on_time_arrivals) / sum(p.total_arrivals)) / 100 AS prior_otp_percentage,
       ['worsening', 'steady', 'improving'][2 + sign(otp_percentage - prior_otp_percentage)]
           AS trend
FROM hourly_delays h
LEFT JOIN hourly_delays p
       ON p.route_id = h.route_id
      AND date_diff('hour', p.performance_hour, h.performance_hour) BETWEEN 1 AND 3
GROUP BY h.route_id, h.performance_hour, h.total_arrivals, h.on_time_arrivals
