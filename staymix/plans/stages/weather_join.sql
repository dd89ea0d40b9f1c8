WITH warm AS (
    SELECT key, count(*) AS warm_record_cnt, min_by(avg_tmpr_c, age) AS avg_tmpr_c
    FROM records WHERE records.avg_tmpr_c > 0 GROUP BY key
)
SELECT id, hotel_id, srch_ci, withChildren, stay_type, warm_record_cnt, avg_tmpr_c
FROM stays JOIN warm USING (key)
WHERE checkin_year = 2016
