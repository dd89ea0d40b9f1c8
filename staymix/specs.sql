-- Definitions that the SQL specifications share. COLUMNS('(data|stay)_cnt') stands for the five count columns.
WITH
kinds(stay_type, tie_rank, erroneous_data_cnt, short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt,
      long_stay_cnt) AS (
    VALUES ('Short Stay', 1, 0, 1, 0, 0, 0),
           ('Standard Stay', 2, 0, 0, 1, 0, 0),
           ('Standard Extended Stay', 3, 0, 0, 0, 1, 0),
           ('Long Stay', 4, 0, 0, 0, 0, 1),
           ('Erroneous', 5, 1, 0, 0, 0, 0)
),
date_texts AS (
    SELECT text, try(make_date(piece.y::INT, coalesce(nullif(piece.m, ''), '1')::INT,
                               coalesce(nullif(piece.d, ''), '1')::INT)) AS day
    FROM (SELECT text, regexp_extract(text, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                                      ['y', 'm', 'd']) AS piece
          FROM (SELECT srch_ci AS text FROM bookings UNION SELECT srch_co FROM bookings))
),
dated AS (
    SELECT bookings.*, checkin.day AS checkin_date, checkout.day AS checkout_date,
           year(checkin.day)::INT AS checkin_year, (checkout.day - checkin.day)::INT AS nights,
           coalesce(srch_children_cnt > 0, false) AS withChildren, hotel_id || '/' || srch_ci AS key,
           CASE WHEN nights = 1 THEN 'Short Stay'
                WHEN nights BETWEEN 2 AND 7 THEN 'Standard Stay'
                WHEN nights BETWEEN 8 AND 14 THEN 'Standard Extended Stay'
                WHEN nights BETWEEN 15 AND 30 THEN 'Long Stay'
                ELSE 'Erroneous' END AS stay_type
    FROM bookings
    LEFT JOIN date_texts AS checkin ON checkin.text = srch_ci
    LEFT JOIN date_texts AS checkout ON checkout.text = srch_co
),
stays AS (SELECT * FROM dated JOIN kinds USING (stay_type)),
legacy_stays AS (
    SELECT * FROM (SELECT * REPLACE (if(nights = 0, 'Long Stay', stay_type) AS stay_type) FROM dated)
    JOIN kinds USING (stay_type)
),
current_stays AS (SELECT * FROM stays QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_no DESC) = 1),
proper_stays AS (SELECT * FROM current_stays WHERE hotel_id IS NOT NULL AND nights BETWEEN 1 AND 30),
checkins AS (
    SELECT hotel_id, checkin_date AS day, count(*) AS booking_cnt FROM stays
    WHERE hotel_id IS NOT NULL AND checkin_date IS NOT NULL GROUP BY ALL
),
all_records AS (
    SELECT *, try_cast(if(regexp_matches(value, '^\s*\{'), value, NULL) AS JSON) AS payload,
           if(json_type(payload, '$.avg_tmpr_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(payload ->> '$.avg_tmpr_c' AS DOUBLE), NULL) AS avg_tmpr_c,
           row_number() OVER (PARTITION BY revised, key
                              ORDER BY timestamp DESC NULLS LAST, log_offset DESC, log_partition DESC) AS age
    FROM (SELECT * REPLACE (decode(key) AS key, decode(value) AS value)
          FROM (SELECT *, false AS revised FROM weather_log UNION ALL SELECT *, true FROM weather_revisions))
),
records AS (SELECT * FROM all_records WHERE NOT revised),
parsed_records AS (
    SELECT key,
           if(json_type(payload, '$.Id') IN ('BIGINT', 'UBIGINT'), try_cast(payload ->> '$.Id' AS BIGINT), NULL) AS Id,
           payload ->> '$.wthr_date' AS wthr_date, avg_tmpr_c, payload ->> '$.year' AS year,
           payload ->> '$.month' AS month, payload ->> '$.day' AS day, value, age
    FROM records
),
newest AS (SELECT * FROM records WHERE age = 1),
revised_newest AS (
    SELECT *, count(*) OVER (PARTITION BY key) AS contenders FROM all_records WHERE age = 1 AND key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC NULLS LAST, revised DESC) = 1
),
day_keys AS (
    SELECT DISTINCT key, try_cast(split_part(key, '/', 1) AS BIGINT) AS hotel_id,
           try_cast(split_part(key, '/', 2) AS DATE) AS day
    FROM records WHERE regexp_full_match(key, '-?\d+/\d{4}-\d\d-\d\d') AND key = hotel_id || '/' || day
),
readings AS (
    SELECT hotel_id, day, avg_tmpr_c FROM newest JOIN day_keys USING (key) WHERE avg_tmpr_c BETWEEN -90 AND 60
),
counted AS (
    SELECT stays.*, avg_tmpr_c FROM stays JOIN newest USING (key) WHERE checkin_date IS NOT NULL AND avg_tmpr_c > 0
),
-- The counted 2017 bookings with their group's opening balance: its counts in tie order, and its leader.
seeded AS (
    SELECT counted.*,
           list_transform([b.short_stay_cnt, b.standard_stay_cnt, b.standard_extended_stay_cnt, b.long_stay_cnt,
                           b.erroneous_data_cnt], lambda n: coalesce(n, 0)::BIGINT) AS seed,
           coalesce(leader.stay_type, 'Erroneous') AS seed_leader,
           seed[coalesce(leader.tie_rank, 5)] AS seed_leader_count
    FROM counted
    LEFT JOIN profile_baseline AS b ON b.hotel_id = counted.hotel_id AND b.with_children = withChildren
    LEFT JOIN kinds AS leader ON leader.stay_type = b.most_popular_stay_type
    WHERE checkin_year = 2017
),
located AS (SELECT * FROM hotels WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
distances AS (
    SELECT a.hotel_id, b.hotel_id AS other_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM located AS a
    JOIN located AS b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1 AND a.hotel_id != b.hotel_id
)
