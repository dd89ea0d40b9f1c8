SELECT id, stay.hotel_id, nights, count(day)::INT AS covered_nights,
       (count(*) FILTER (avg_tmpr_c <= 0))::INT AS cold_nights,
       min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c, avg(avg_tmpr_c) AS mean_tmpr_c
FROM proper_stays AS stay
LEFT JOIN readings ON readings.hotel_id = stay.hotel_id AND day >= checkin_date AND day < checkout_date
GROUP BY ALL
