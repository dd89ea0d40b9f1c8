WITH versions AS (
    SELECT DISTINCT id, stay_type, hotel_id, checkin_date, nights, withChildren,
           dense_rank() OVER (PARTITION BY id ORDER BY delivery_no) AS version_no
    FROM stays
),
steps AS (
    SELECT a.stay_type AS old_stay_type, b.stay_type AS new_stay_type,
           a.hotel_id IS DISTINCT FROM b.hotel_id AS hotel, a.checkin_date IS DISTINCT FROM b.checkin_date AS checkin,
           a.nights IS DISTINCT FROM b.nights AS nights, a.withChildren != b.withChildren AS party
    FROM versions AS a JOIN versions AS b ON b.id = a.id AND b.version_no = a.version_no + 1
)
SELECT old_stay_type, new_stay_type, count(*) AS amendment_cnt,
       count(*) FILTER (hotel) AS moved_hotel_cnt, count(*) FILTER (checkin) AS moved_checkin_cnt,
       count(*) FILTER (nights) AS changed_nights_cnt, count(*) FILTER (party) AS changed_party_cnt
FROM steps
WHERE hotel OR checkin OR nights OR party
GROUP BY ALL
