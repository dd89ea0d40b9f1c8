WITH frosts AS (
    SELECT *, day - (row_number() OVER (PARTITION BY hotel_id ORDER BY day))::INT AS spell
    FROM readings WHERE avg_tmpr_c <= 0
),
spells AS (
    SELECT hotel_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS spell_days,
           min(avg_tmpr_c) AS min_tmpr_c
    FROM frosts GROUP BY hotel_id, spell
)
SELECT spells.*, count(id) AS stay_cnt
FROM spells LEFT JOIN proper_stays AS stay
     ON stay.hotel_id = spells.hotel_id AND checkin_date <= spell_end AND checkout_date > spell_start
GROUP BY ALL
