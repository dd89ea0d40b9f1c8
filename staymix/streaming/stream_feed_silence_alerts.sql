WITH signs AS (
    SELECT DISTINCT try_cast(split_part(key, '/', 1) AS BIGINT) AS hotel_id, timestamp
    FROM records WHERE timestamp IS NOT NULL AND starts_with(key, hotel_id || '/')
)
SELECT hotel_id, timestamp AS silent_since,
       lead(timestamp) OVER (PARTITION BY hotel_id ORDER BY timestamp) AS resumed_at
FROM signs
QUALIFY epoch_us(coalesce(resumed_at, max(timestamp) OVER ())) - epoch_us(timestamp) > 72 * 3600000000
