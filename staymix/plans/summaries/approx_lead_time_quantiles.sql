WITH leads AS (
    SELECT checkin_year, stay_type, withChildren, count(*) AS booking_cnt,
           list_sort(list((checkin_date - make_timestamp(epoch_us(date_time))::DATE)::INT)) AS days
    FROM stays WHERE checkin_year IN (2016, 2017) AND date_time IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(booking_cnt * 50 + 99) // 100] AS p50_days,
       days[(booking_cnt * 90 + 99) // 100] AS p90_days, days[(booking_cnt * 99 + 99) // 100] AS p99_days
FROM leads
