SELECT country, stay_type,
       (row_number() OVER (PARTITION BY country, stay_type ORDER BY count(*) DESC, hotel_id))::INT AS hotel_rank,
       hotel_id, count(*) AS booking_cnt, count(*) / sum(count(*)) OVER (PARTITION BY hotel_id) AS type_share
FROM counted JOIN hotels USING (hotel_id)
WHERE checkin_year = 2017 AND country IS NOT NULL
GROUP BY country, stay_type, hotel_id
QUALIFY hotel_rank <= 10
