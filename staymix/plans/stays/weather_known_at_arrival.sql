WITH judged AS (
    SELECT hotel_id, delivery_no, coalesce(first(avg_tmpr_c > 0 ORDER BY age), false) AS warm_now,
           coalesce(first(avg_tmpr_c > 0 ORDER BY age) FILTER (timestamp <= arrived_at), false) AS warm_then
    FROM (SELECT *, row_number() OVER () AS row_no FROM stays) LEFT JOIN records USING (key)
    WHERE checkin_year = 2017 AND hotel_id IS NOT NULL
    GROUP BY hotel_id, delivery_no, row_no
)
SELECT hotel_id, delivery_no,
       count(*) FILTER (warm_then AND warm_now) AS confirmed_cnt,
       count(*) FILTER (NOT warm_then AND warm_now) AS missed_cnt,
       count(*) FILTER (warm_then AND NOT warm_now) AS revoked_cnt,
       count(*) FILTER (NOT warm_then AND NOT warm_now) AS excluded_cnt
FROM judged
GROUP BY ALL
