SELECT id, hotel_id, srch_ci, srch_co, srch_children_cnt, min(delivery_no) AS first_delivery_no
FROM bookings
GROUP BY ALL
