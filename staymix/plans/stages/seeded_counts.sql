SELECT hotel_id, withChildren,
       (seed[5] + sum(erroneous_data_cnt))::BIGINT AS erroneous_data_cnt,
       (seed[1] + sum(short_stay_cnt))::BIGINT AS short_stay_cnt,
       (seed[2] + sum(standard_stay_cnt))::BIGINT AS standard_stay_cnt,
       (seed[3] + sum(standard_extended_stay_cnt))::BIGINT AS standard_extended_stay_cnt,
       (seed[4] + sum(long_stay_cnt))::BIGINT AS long_stay_cnt
FROM seeded
GROUP BY hotel_id, withChildren, seed
