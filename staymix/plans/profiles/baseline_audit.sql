WITH listed AS (
    SELECT *, [short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt, long_stay_cnt, erroneous_data_cnt] AS raw,
           list_transform(raw, lambda n: coalesce(n, 0)) AS counts,
           (SELECT list(stay_type ORDER BY tie_rank) FROM kinds) AS names
    FROM profile_baseline
)
SELECT hotel_id, with_children AS withChildren,
       CASE WHEN list_count(raw) < 5 OR list_min(raw) < 0 THEN 'bad_count'
            WHEN list_position(names, most_popular_stay_type) IS NULL THEN 'unknown_leader'
            WHEN counts[list_position(names, most_popular_stay_type)] < list_max(counts) THEN 'stale_leader'
       END AS fault,
       most_popular_stay_type AS stored_leader, names[list_position(counts, list_max(counts))] AS true_leader
FROM listed
WHERE fault IS NOT NULL
