SELECT checkin_year, hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT,
       mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM counted
GROUP BY ALL
