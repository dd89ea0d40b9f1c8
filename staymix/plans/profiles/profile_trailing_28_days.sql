WITH days AS (SELECT DISTINCT hotel_id, checkin_date AS day FROM counted)
SELECT hotel_id, day AS checkin_date, sum(COLUMNS('(data|stay)_cnt'))::BIGINT,
       mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM days JOIN counted USING (hotel_id)
WHERE counted.checkin_date BETWEEN day - 27 AND day
GROUP BY hotel_id, day
