WITH histories AS (
    SELECT id, min(delivery_no) AS first_delivery_no, count(DISTINCT delivery_no)::INT AS version_cnt,
           count(DISTINCT (hotel_id, srch_ci, srch_co, srch_children_cnt)) > 1 AS amended
    FROM bookings GROUP BY id
)
SELECT id, hotel_id, srch_ci, srch_co, srch_children_cnt, delivery_no, first_delivery_no, version_cnt, amended
FROM current_stays JOIN histories USING (id)
