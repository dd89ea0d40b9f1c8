-- A booking sets a record when its type's count passes every earlier one. The leader is the type of the last record.
WITH steps AS (
    SELECT *, seed[tie_rank] + row_number() OVER (PARTITION BY hotel_id, withChildren, stay_type
                                                  ORDER BY delivery_no, id) AS reached
    FROM seeded
),
highs AS (
    SELECT * FROM steps
    QUALIFY reached > greatest(seed_leader_count, max(reached) OVER (
        PARTITION BY hotel_id, withChildren ORDER BY delivery_no, id, reached
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
),
changes AS (
    SELECT *, coalesce(lag(stay_type) OVER (PARTITION BY hotel_id, withChildren ORDER BY reached), seed_leader) AS old
    FROM highs QUALIFY old != stay_type
)
SELECT hotel_id, withChildren,
       (row_number() OVER (PARTITION BY hotel_id, withChildren ORDER BY reached))::INT AS change_no,
       id, old AS old_leader, stay_type AS new_leader, reached AS new_leader_cnt
FROM changes
