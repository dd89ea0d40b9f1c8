WITH cutoffs AS (SELECT DISTINCT delivery_no AS cutoff FROM bookings),
standings AS (
    SELECT cutoff, count(*) FILTER (delivery_no <= cutoff) AS seen, count(*) FILTER (delivery_no > cutoff) AS missed,
           mode(stay_type ORDER BY tie_rank) FILTER (delivery_no <= cutoff)
               != mode(stay_type ORDER BY tie_rank) AS wrong
    FROM cutoffs JOIN counted ON checkin_year = 2016
    GROUP BY cutoff, hotel_id, withChildren
)
SELECT cutoff AS delivery_no, coalesce(sum(seen), 0)::BIGINT AS seen_cnt,
       coalesce(sum(missed), 0)::BIGINT AS missed_cnt,
       count(*) FILTER (seen = 0) AS missed_group_cnt, count(*) FILTER (wrong) AS wrong_leader_cnt
FROM cutoffs LEFT JOIN standings USING (cutoff)
GROUP BY cutoff
