WITH chosen AS (SELECT * FROM counted WHERE checkin_year IN (2016, 2017)),
parties AS (
    SELECT hotel_id, withChildren, count(*) AS party_n, sum(party_n) OVER (PARTITION BY hotel_id) AS n
    FROM chosen GROUP BY hotel_id, withChildren
),
types AS (SELECT hotel_id, stay_type, count(*) AS type_n FROM chosen GROUP BY ALL),
cells AS (SELECT hotel_id, withChildren, stay_type, count(*) AS observed FROM chosen GROUP BY ALL)
SELECT hotel_id, n::BIGINT AS booking_cnt, (count(DISTINCT stay_type) - 1)::INT AS dof,
       sum(pow(coalesce(observed, 0) - party_n * type_n / n, 2) / (party_n * type_n / n)) AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM parties JOIN types USING (hotel_id) LEFT JOIN cells USING (hotel_id, withChildren, stay_type)
WHERE party_n < n
GROUP BY hotel_id, n
