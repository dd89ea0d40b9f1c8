WITH steps AS (
    SELECT *, seed[tie_rank] + row_number() OVER (PARTITION BY hotel_id, withChildren, stay_type
                                                  ORDER BY delivery_no, id) AS reached
    FROM seeded
),
leaders AS (
    SELECT hotel_id, withChildren, seed_leader,
           if(max(reached) > seed_leader_count, first(stay_type ORDER BY reached DESC, delivery_no, id), seed_leader)
               AS holding_leader,
           [seed[1] + sum(short_stay_cnt), seed[2] + sum(standard_stay_cnt), seed[3] + sum(standard_extended_stay_cnt),
            seed[4] + sum(long_stay_cnt), seed[5] + sum(erroneous_data_cnt)] AS counts
    FROM steps GROUP BY hotel_id, withChildren, seed, seed_leader, seed_leader_count
)
SELECT hotel_id, withChildren, seed_leader, holding_leader, stay_type AS recounted_leader
FROM leaders JOIN kinds ON tie_rank = list_position(counts, list_max(counts))
