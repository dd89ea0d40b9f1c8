-- Each delivery is one micro-batch, and micro-batches count from 0.
WITH waves AS (SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) - 1 AS wave FROM bookings GROUP BY 1),
steps AS (
    SELECT *,
           seed[tie_rank] + row_number() OVER (PARTITION BY hotel_id, withChildren, stay_type
                                               ORDER BY delivery_no, id) AS reached
    FROM seeded JOIN waves USING (delivery_no)
),
touches AS (SELECT DISTINCT wave AS batch_id, hotel_id, withChildren FROM steps)
SELECT hotel_id, withChildren,
       (seed[5] + sum(erroneous_data_cnt))::INT AS erroneous_data_cnt,
       (seed[1] + sum(short_stay_cnt))::INT AS short_stay_cnt,
       (seed[2] + sum(standard_stay_cnt))::INT AS standard_stay_cnt,
       (seed[3] + sum(standard_extended_stay_cnt))::INT AS standard_extended_stay_cnt,
       (seed[4] + sum(long_stay_cnt))::INT AS long_stay_cnt,
       if(max(reached) > seed_leader_count, first(stay_type ORDER BY reached DESC, steps.delivery_no, id),
          seed_leader) AS most_popular_stay_type,
       batch_id
FROM touches JOIN steps USING (hotel_id, withChildren)
WHERE wave <= batch_id
GROUP BY batch_id, hotel_id, withChildren, seed, seed_leader, seed_leader_count
