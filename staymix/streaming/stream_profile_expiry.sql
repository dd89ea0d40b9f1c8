WITH paused AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER by_arrival > 2000000 AS after_pause
    FROM seeded WINDOW by_arrival AS (PARTITION BY hotel_id, withChildren ORDER BY arrived_at)
),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY hotel_id, withChildren ORDER BY arrived_at) AS session
    FROM paused
),
steps AS (
    SELECT *, seed[tie_rank] + row_number() OVER (PARTITION BY hotel_id, withChildren, session, stay_type
                                                  ORDER BY arrived_at, delivery_no, id) AS reached
    FROM sessions
)
SELECT hotel_id, withChildren, max(arrived_at) AS last_arrived_at,
       (seed[5] + sum(erroneous_data_cnt))::INT AS erroneous_data_cnt,
       (seed[1] + sum(short_stay_cnt))::INT AS short_stay_cnt,
       (seed[2] + sum(standard_stay_cnt))::INT AS standard_stay_cnt,
       (seed[3] + sum(standard_extended_stay_cnt))::INT AS standard_extended_stay_cnt,
       (seed[4] + sum(long_stay_cnt))::INT AS long_stay_cnt,
       if(max(reached) > seed_leader_count, first(stay_type ORDER BY reached DESC, arrived_at, steps.delivery_no, id),
          seed_leader) AS most_popular_stay_type,
       (SELECT max(epoch_us(arrived_at)) FROM seeded) - epoch_us(last_arrived_at) > 2000000 AS expired
FROM steps
GROUP BY hotel_id, withChildren, session, seed, seed_leader, seed_leader_count
