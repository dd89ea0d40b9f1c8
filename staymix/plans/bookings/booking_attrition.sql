SELECT checkin_year,
       CASE WHEN checkin_date IS NULL THEN 'bad_checkin'
            WHEN hotel_id IS NULL THEN 'no_hotel'
            WHEN newest.key IS NULL THEN 'no_weather'
            WHEN avg_tmpr_c IS NULL THEN 'no_temperature'
            WHEN avg_tmpr_c <= 0 THEN 'cold'
            ELSE 'counted' END AS outcome,
       count(*) AS booking_cnt, count(DISTINCT hotel_id) AS hotel_cnt
FROM stays LEFT JOIN newest USING (key)
GROUP BY ALL
