WITH missing AS (SELECT * FROM checkins ANTI JOIN readings USING (hotel_id, day) WHERE year(day) IN (2016, 2017)),
offers AS (
    SELECT distances.hotel_id, day, other_id AS donor_hotel_id, distance_km, avg_tmpr_c
    FROM distances JOIN readings ON readings.hotel_id = other_id WHERE distance_km <= 10
)
SELECT hotel_id, day AS checkin_date, booking_cnt, donor_hotel_id, distance_km, avg_tmpr_c
FROM missing LEFT JOIN offers USING (hotel_id, day)
QUALIFY row_number() OVER (PARTITION BY hotel_id, day ORDER BY distance_km, donor_hotel_id) = 1
