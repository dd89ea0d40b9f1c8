SELECT if(avg_tmpr_c IS NULL, NULL, least(greatest(ceil(avg_tmpr_c / 5) * 5, -20), 40))::INT AS band_top, withChildren,
       sum(COLUMNS('(data|stay)_cnt'))::BIGINT, mode(stay_type ORDER BY tie_rank) AS most_popular_stay_type
FROM stays LEFT JOIN newest USING (key)
WHERE checkin_year IN (2016, 2017)
GROUP BY ALL
