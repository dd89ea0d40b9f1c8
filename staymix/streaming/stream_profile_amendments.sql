SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT,
       mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM current_stays JOIN newest USING (key)
WHERE checkin_year = 2017 AND avg_tmpr_c > 0
GROUP BY ALL
