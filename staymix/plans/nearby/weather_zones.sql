WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM distances WHERE distance_km <= 2),
reachable(hotel_id, other_id) AS (
    SELECT hotel_id, hotel_id FROM hotels
    UNION
    SELECT reachable.hotel_id, links.other_id FROM reachable JOIN links ON links.hotel_id = reachable.other_id
)
SELECT hotel_id, min(other_id) AS zone_id, count(*) AS zone_size,
       count(*) FILTER (other_id IN (SELECT hotel_id FROM readings)) AS reporting_cnt
FROM reachable
GROUP BY hotel_id
