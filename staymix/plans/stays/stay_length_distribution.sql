SELECT hotel_id, withChildren, count(*) AS stay_cnt, avg(nights) AS mean_nights,
       list_sort(list(nights))[(count(*) + 1) // 2] AS median_nights,
       list_sort(list(nights))[(count(*) * 9 + 9) // 10] AS p90_nights, mode(nights ORDER BY nights) AS modal_nights
FROM counted
WHERE checkin_year IN (2016, 2017) AND nights BETWEEN 1 AND 30
GROUP BY hotel_id, withChildren
