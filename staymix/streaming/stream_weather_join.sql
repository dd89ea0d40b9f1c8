SELECT hotel_id, srch_ci, withChildren, stay_type, delivery_no, count(*) AS booking_cnt
FROM counted
WHERE checkin_year = 2017
GROUP BY ALL
