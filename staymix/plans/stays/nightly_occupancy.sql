WITH spread AS (SELECT *, checkin_date + unnest(range(nights))::INT AS night FROM proper_stays)
SELECT hotel_id, night, count(*) AS stay_cnt, count(*) FILTER (withChildren) AS family_cnt,
       sum(if(srch_rm_cnt >= 1, srch_rm_cnt, 1))::BIGINT AS booked_rooms,
       if(room_cnt > 0, booked_rooms / room_cnt, NULL) AS occupancy
FROM spread LEFT JOIN hotels USING (hotel_id)
GROUP BY hotel_id, night, room_cnt
