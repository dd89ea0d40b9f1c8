WITH warm AS (SELECT key FROM newest WHERE avg_tmpr_c > 0)
SELECT hotel_id, checkin_year, count(*) AS odd_cnt, count(raw.key) AS counted_cnt,
       count(respelled.key) FILTER (raw.key IS NULL) AS recoverable_cnt
FROM stays
LEFT JOIN warm AS raw ON raw.key = stays.key
LEFT JOIN warm AS respelled ON respelled.key = hotel_id || '/' || checkin_date
WHERE hotel_id IS NOT NULL AND checkin_year IN (2016, 2017) AND srch_ci != checkin_date::VARCHAR
GROUP BY ALL
