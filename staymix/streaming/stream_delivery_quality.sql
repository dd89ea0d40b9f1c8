WITH figures AS (
    SELECT delivery_no, count(*) AS row_cnt, count(*) - count(DISTINCT id) AS repeat_cnt,
           count(DISTINCT id) FILTER (delivery_no > first_delivery_no) AS resent_cnt,
           count(*) FILTER (hotel_id IS NULL OR checkin_date IS NULL) AS unusable_cnt,
           count(*) FILTER (stay_type = 'Erroneous') AS erroneous_cnt
    FROM (SELECT *, min(delivery_no) OVER (PARTITION BY id) AS first_delivery_no FROM stays)
    GROUP BY delivery_no
)
SELECT *, erroneous_cnt / row_cnt AS erroneous_share,
       (SELECT sum(erroneous_cnt) / sum(row_cnt) FROM figures AS earlier
        WHERE earlier.delivery_no < figures.delivery_no) AS earlier_erroneous_share
FROM figures
