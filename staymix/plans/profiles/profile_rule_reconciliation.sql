WITH batch AS (
    SELECT hotel_id, withChildren, mode(stay_type ORDER BY tie_rank) AS batch_leader
    FROM counted WHERE checkin_year = 2017 GROUP BY ALL
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, withChildren, stay_type ORDER BY delivery_no, id) AS reached
    FROM legacy_stays JOIN newest USING (key) WHERE checkin_year = 2017 AND avg_tmpr_c > 0
)
SELECT hotel_id, withChildren, batch_leader, first(stay_type ORDER BY reached DESC, delivery_no, id) AS stream_leader,
       count(*) AS booking_cnt, count(*) FILTER (nights = 0) AS zero_night_cnt
FROM steps JOIN batch USING (hotel_id, withChildren)
GROUP BY hotel_id, withChildren, batch_leader
HAVING batch_leader != stream_leader
