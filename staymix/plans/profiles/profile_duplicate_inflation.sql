WITH matched AS (
    SELECT hotel_id, count(*) AS matches, min(age) = 1 AS still_warm
    FROM (SELECT *, row_number() OVER () AS row_no FROM stays WHERE checkin_year = 2016) JOIN records USING (key)
    WHERE avg_tmpr_c > 0 GROUP BY hotel_id, row_no
)
SELECT hotel_id, sum(matches)::BIGINT AS raw_cnt, count(*) FILTER (still_warm) AS compacted_cnt,
       count(*) FILTER (NOT still_warm) AS stale_cnt, sum(matches - 1)::BIGINT AS duplicate_cnt
FROM matched
GROUP BY hotel_id
