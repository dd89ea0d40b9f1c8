SELECT user_id, sum(COLUMNS('(data|stay)_cnt'))::BIGINT, mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type,
       count(DISTINCT hotel_id) AS hotel_cnt, count(*) FILTER (withChildren) AS family_cnt,
       max(checkin_date) AS last_checkin
FROM current_stays
WHERE user_id IS NOT NULL AND checkin_date IS NOT NULL
GROUP BY user_id
