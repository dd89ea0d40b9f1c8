SELECT id, hotel_id, srch_ci, withChildren, nights AS durationOfStay, stay_type, avg_tmpr_c
FROM counted
WHERE checkin_year = 2017
