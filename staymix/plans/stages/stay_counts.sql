SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::BIGINT
FROM counted
WHERE checkin_year = 2017
GROUP BY ALL
