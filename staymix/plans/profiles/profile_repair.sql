WITH signed AS (
    SELECT stays.*, sign
    FROM stays JOIN (SELECT key, -1 AS sign FROM newest WHERE avg_tmpr_c > 0
                     UNION ALL SELECT key, 1 FROM revised_newest WHERE avg_tmpr_c > 0) USING (key)
    WHERE checkin_year = 2016
)
SELECT hotel_id, withChildren,
       sum(sign * erroneous_data_cnt)::INT AS erroneous_delta,
       sum(sign * short_stay_cnt)::INT AS short_delta,
       sum(sign * standard_stay_cnt)::INT AS standard_delta,
       sum(sign * standard_extended_stay_cnt)::INT AS standard_extended_delta,
       sum(sign * long_stay_cnt)::INT AS long_delta,
       mode(stay_type ORDER BY tie_rank) FILTER (sign < 0) AS old_leader,
       mode(stay_type ORDER BY tie_rank) FILTER (sign > 0) AS new_leader
FROM signed
GROUP BY hotel_id, withChildren
HAVING [erroneous_delta, short_delta, standard_delta, standard_extended_delta, long_delta] != [0, 0, 0, 0, 0]
