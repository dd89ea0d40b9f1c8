SELECT hotel_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS reading_days,
       (count(*) FILTER (avg_tmpr_c > 0))::INT AS warm_days,
       min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c, avg(avg_tmpr_c) AS mean_tmpr_c,
       coalesce(sum(booking_cnt) FILTER (avg_tmpr_c > 0), 0)::BIGINT AS warm_checkins,
       coalesce(sum(booking_cnt) FILTER (avg_tmpr_c <= 0), 0)::BIGINT AS cold_checkins
FROM readings LEFT JOIN checkins USING (hotel_id, day)
GROUP BY ALL
