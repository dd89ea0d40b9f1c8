SELECT id, delivery_no, hotel_id, srch_ci, srch_co,
       concat_ws(',', if(hotel_id IS NULL, 'no_hotel', NULL),
                      if(hotel_id IS NOT NULL AND hotels.hotel_id IS NULL, 'unknown_hotel', NULL),
                      if(checkin_date IS NULL, 'bad_checkin', NULL),
                      if(checkout_date IS NULL, 'bad_checkout', NULL),
                      if(nights NOT BETWEEN 1 AND 30, 'bad_duration', NULL),
                      if(srch_children_cnt >= 0, NULL, 'bad_children')) AS reasons
FROM stays LEFT JOIN hotels USING (hotel_id)
WHERE reasons != ''
