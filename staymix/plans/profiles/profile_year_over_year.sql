WITH weighted AS (
    SELECT *,
           if(checkin_year = 2016, -1, 1) / count(*) OVER (PARTITION BY hotel_id, withChildren, checkin_year) AS share
    FROM counted WHERE checkin_year IN (2016, 2017)
)
SELECT hotel_id, withChildren,
       count(*) FILTER (checkin_year = 2016) AS cnt_2016, count(*) FILTER (checkin_year = 2017) AS cnt_2017,
       mode(stay_type ORDER BY tie_rank) FILTER (checkin_year = 2016) AS leader_2016,
       mode(stay_type ORDER BY tie_rank) FILTER (checkin_year = 2017) AS leader_2017,
       if(cnt_2016 > 0 AND cnt_2017 > 0,
          abs(sum(share * erroneous_data_cnt)) + abs(sum(share * short_stay_cnt)) + abs(sum(share * standard_stay_cnt))
          + abs(sum(share * standard_extended_stay_cnt)) + abs(sum(share * long_stay_cnt)), NULL) / 2 AS mix_shift,
       CASE WHEN cnt_2016 = 0 THEN 'new' WHEN cnt_2017 = 0 THEN 'gone'
            WHEN leader_2016 = leader_2017 THEN 'same' ELSE 'changed' END AS status
FROM weighted
GROUP BY hotel_id, withChildren
