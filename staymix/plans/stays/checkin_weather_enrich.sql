WITH chosen AS (SELECT *, row_number() OVER () AS row_no FROM stays WHERE checkin_year IN (2016, 2017))
SELECT id, delivery_no, chosen.hotel_id, checkin_date, avg_tmpr_c, (checkin_date - day)::INT AS reading_age_days
FROM chosen LEFT JOIN readings ON readings.hotel_id = chosen.hotel_id AND day BETWEEN checkin_date - 3 AND checkin_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY day DESC) = 1
