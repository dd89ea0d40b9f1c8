WITH swept AS (
    SELECT threshold_c, hotel_id, withChildren, count(*) AS booking_cnt,
           mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
    FROM stays JOIN newest USING (key)
    JOIN (VALUES (-5), (0), (5), (10), (15), (20)) AS thresholds(threshold_c) ON avg_tmpr_c > threshold_c
    WHERE checkin_year = 2016 GROUP BY ALL
)
SELECT swept.*, zero.most_popular_stay_type AS leader_at_zero
FROM swept LEFT JOIN (FROM swept WHERE threshold_c = 0) AS zero USING (hotel_id, withChildren)
