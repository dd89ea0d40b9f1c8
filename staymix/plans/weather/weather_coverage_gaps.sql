WITH gaps AS (
    SELECT hotel_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY hotel_id ORDER BY day) - 1 AS gap_end
    FROM readings QUALIFY gap_end >= gap_start
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS gap_days, coalesce(sum(booking_cnt), 0)::BIGINT AS booking_cnt
FROM gaps LEFT JOIN checkins ON checkins.hotel_id = gaps.hotel_id AND day BETWEEN gap_start AND gap_end
GROUP BY ALL
