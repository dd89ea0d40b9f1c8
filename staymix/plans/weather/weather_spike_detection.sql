SELECT a.hotel_id, a.day AS wthr_date, a.avg_tmpr_c, list_sort(list(b.avg_tmpr_c))[(count(*) + 1) // 2] AS typical_c,
       count(*)::INT AS neighbour_cnt
FROM readings AS a JOIN readings AS b ON b.hotel_id = a.hotel_id AND abs(b.day - a.day) BETWEEN 1 AND 3
GROUP BY a.hotel_id, a.day, a.avg_tmpr_c
HAVING neighbour_cnt >= 3 AND abs(a.avg_tmpr_c - typical_c) > 12
