SELECT DISTINCT hotel_id, withChildren, seed[5] AS seed_erroneous_data_cnt, seed[1] AS seed_short_stay_cnt,
       seed[2] AS seed_standard_stay_cnt, seed[3] AS seed_standard_extended_stay_cnt, seed[4] AS seed_long_stay_cnt,
       seed_leader
FROM seeded
