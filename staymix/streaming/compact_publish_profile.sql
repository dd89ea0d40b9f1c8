WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, withChildren, stay_type
                                 ORDER BY checkin_year, delivery_no, id) AS reached
    FROM counted WHERE checkin_year IN (2016, 2017)
)
-- The leader is the type that first reached the highest count. Within 2016, that goes by the order of the types.
SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT,
       first(stay_type ORDER BY reached DESC, checkin_year, if(checkin_year = 2016, tie_rank, 0), delivery_no, id)
           AS most_popular_stay_type,
       max(checkin_year) = 2017 AS updated
FROM steps
GROUP BY hotel_id, withChildren
