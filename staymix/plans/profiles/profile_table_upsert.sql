WITH stored AS (SELECT * RENAME (with_children AS withChildren) FROM profile_baseline),
added AS (SELECT hotel_id, withChildren, COLUMNS('(data|stay)_cnt') FROM counted WHERE checkin_year = 2016),
merged AS (
    SELECT hotel_id, withChildren, sum(COLUMNS('(data|stay)_cnt'))::INT,
           if(bool_or(old), 'updated', 'inserted') AS action
    FROM (FROM added UNION ALL BY NAME SELECT *, true AS old FROM stored SEMI JOIN added USING (hotel_id, withChildren))
    GROUP BY ALL
),
ranked AS (
    SELECT merged.*, stay_type, tie_rank,
           [merged.short_stay_cnt, merged.standard_stay_cnt, merged.standard_extended_stay_cnt, merged.long_stay_cnt,
            merged.erroneous_data_cnt][tie_rank] AS n
    FROM merged, kinds
)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN added USING (hotel_id, withChildren)
UNION ALL BY NAME
SELECT * EXCLUDE (stay_type, tie_rank, n), first(stay_type ORDER BY n DESC, tie_rank) AS most_popular_stay_type
FROM ranked GROUP BY ALL
