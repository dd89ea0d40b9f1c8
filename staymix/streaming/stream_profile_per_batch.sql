WITH warm AS (SELECT key FROM records WHERE avg_tmpr_c > 0),
openings AS (
    SELECT hotel_id, withChildren, mode(stay_type ORDER BY tie_rank) AS leader,
           [sum(short_stay_cnt), sum(standard_stay_cnt), sum(standard_extended_stay_cnt), sum(long_stay_cnt),
            sum(erroneous_data_cnt)] AS counts
    FROM stays JOIN warm USING (key) WHERE checkin_year = 2016 GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(counts, [0, 0, 0, 0, 0]) AS seed, coalesce(leader, 'Erroneous') AS seed_leader,
           list_max(seed) AS seed_leader_count,
           seed[tie_rank] + row_number() OVER (PARTITION BY delivery_no, hotel_id, withChildren, stay_type
                                               ORDER BY id) AS reached
    FROM legacy_stays JOIN warm USING (key) LEFT JOIN openings USING (hotel_id, withChildren) WHERE checkin_year = 2017
)
SELECT delivery_no, hotel_id, withChildren,
       (seed[5] + sum(erroneous_data_cnt))::INT AS erroneous_data_cnt,
       (seed[1] + sum(short_stay_cnt))::INT AS short_stay_cnt,
       (seed[2] + sum(standard_stay_cnt))::INT AS standard_stay_cnt,
       (seed[3] + sum(standard_extended_stay_cnt))::INT AS standard_extended_stay_cnt,
       (seed[4] + sum(long_stay_cnt))::INT AS long_stay_cnt,
       if(max(reached) > seed_leader_count, first(stay_type ORDER BY reached DESC, steps.delivery_no, id),
          seed_leader) AS most_popular_stay_type
FROM steps
GROUP BY delivery_no, hotel_id, withChildren, seed, seed_leader, seed_leader_count
