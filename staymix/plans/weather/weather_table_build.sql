SELECT * EXCLUDE (value, age), coalesce(avg_tmpr_c > 0, false) AS is_warm
FROM parsed_records
WHERE age = 1 AND key IS NOT NULL AND value IS NOT NULL
