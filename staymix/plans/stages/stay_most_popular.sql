WITH counts AS (
    SELECT hotel_id, withChildren, stay_type, tie_rank, count(*) AS n
    FROM counted WHERE checkin_year = 2017 GROUP BY ALL
)
SELECT hotel_id, withChildren, first(stay_type ORDER BY n DESC, tie_rank) AS most_popular_stay_type,
       max(n) - coalesce(list(n ORDER BY n DESC)[2], 0) AS margin
FROM counts
GROUP BY hotel_id, withChildren
