SELECT b.id, b.user_id, b.hotel_id, b.checkin_date, a.id AS earlier_id, a.hotel_id AS earlier_hotel_id,
       (least(a.checkout_date, b.checkout_date) - b.checkin_date)::INT AS shared_nights
FROM proper_stays AS a JOIN proper_stays AS b ON a.user_id = b.user_id AND a.checkout_date > b.checkin_date
WHERE (a.checkin_date, a.id) < (b.checkin_date, b.id)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.checkout_date DESC, a.id DESC) = 1
