SELECT id, srch_ci, srch_co, srch_children_cnt, hotel_id, withChildren, nights AS durationOfStay, key, stay_type,
       checkin_year
FROM stays
WHERE checkin_year IN (2016, 2017)
