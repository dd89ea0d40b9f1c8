WITH kept AS (
    SELECT *, make_timestamp(epoch_us(date_time)) AS utc, date_trunc('week', utc)::DATE AS week_start
    FROM stays WHERE hotel_id IS NOT NULL AND date_time IS NOT NULL
),
clocks AS (
    SELECT delivery_no,
           max(max(utc)) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM kept GROUP BY delivery_no
),
judged AS (
    SELECT *, coalesce(clock >= week_start + INTERVAL 21 DAY, false) AS late FROM kept JOIN clocks USING (delivery_no)
)
SELECT hotel_id, week_start, sum(COLUMNS('(data|stay)_cnt') * (NOT late)::INT)::BIGINT,
       count(*) FILTER (late) AS late_cnt
FROM judged
GROUP BY ALL
