WITH placed AS (
    SELECT counted.*, coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
           coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city
    FROM counted LEFT JOIN hotels USING (hotel_id) WHERE checkin_year = 2016
)
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level, country, city,
       count(DISTINCT hotel_id) AS hotel_cnt, sum(COLUMNS('(data|stay)_cnt'))::BIGINT,
       mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM placed
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
