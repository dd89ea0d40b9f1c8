WITH usable AS (SELECT hotel_id, srch_ci FROM bookings WHERE hotel_id IS NOT NULL AND srch_ci IS NOT NULL)
SELECT hotel_id, srch_ci, count(*) AS booking_estimate
FROM usable
GROUP BY GROUPING SETS ((hotel_id, srch_ci), (hotel_id))
HAVING count(*) * 10000 >= (SELECT count(*) FROM usable)
