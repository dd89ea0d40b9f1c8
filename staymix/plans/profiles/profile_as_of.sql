WITH known AS (
    SELECT * FROM records WHERE timestamp <= TIMESTAMPTZ '2016-10-02 00:00:00Z'
    QUALIFY age = min(age) OVER (PARTITION BY key)
)
SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT,
       mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM stays JOIN known USING (key)
WHERE checkin_year = 2016 AND avg_tmpr_c > 0 AND arrived_at <= TIMESTAMPTZ '2016-10-02 00:00:00Z'
GROUP BY ALL
