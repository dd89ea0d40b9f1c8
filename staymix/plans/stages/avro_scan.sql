SELECT srch_ci, srch_co, srch_children_cnt, hotel_id FROM bookings
