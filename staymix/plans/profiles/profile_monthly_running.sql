WITH months AS (SELECT (DATE '2016-01-01' + to_months(n))::DATE AS month_start FROM range(24) AS offsets(n))
SELECT hotel_id, withChildren, month_start, count(*) FILTER (checkin_date >= month_start) AS month_cnt,
       sum(COLUMNS('(data|stay)_cnt'))::BIGINT, mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM counted JOIN months ON checkin_date <= last_day(month_start)
WHERE checkin_year IN (2016, 2017)
GROUP BY hotel_id, withChildren, month_start
