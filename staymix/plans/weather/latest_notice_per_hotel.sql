WITH split AS (
    SELECT key::VARCHAR AS key, value,
           regexp_extract(timestamp,
                          '^\s*(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$',
                          ['day', 'minute', 'second', 'zone']) AS piece
    FROM hotel_notices
),
typed AS (
    SELECT *, try_cast(piece.day || ' ' || coalesce(nullif(piece.minute, ''), '00:00')
                       || coalesce(nullif(piece.second, ''), ':00') || coalesce(nullif(piece.zone, ''), 'Z')
                       AS TIMESTAMPTZ) AS instant
    FROM split
)
SELECT key, value, instant AS timestamp
FROM typed
QUALIFY row_number() OVER (PARTITION BY key ORDER BY instant DESC NULLS LAST, value DESC NULLS LAST) = 1
