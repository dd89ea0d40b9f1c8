WITH marked AS (
    SELECT *, lag(age) OVER by_age IS NULL OR avg_tmpr_c IS DISTINCT FROM lag(avg_tmpr_c) OVER by_age AS starts
    FROM records WHERE key IS NOT NULL AND timestamp IS NOT NULL
    WINDOW by_age AS (PARTITION BY key ORDER BY age DESC)
),
numbered AS (SELECT *, (sum(starts::INT) OVER (PARTITION BY key ORDER BY age DESC))::INT AS version_no FROM marked)
SELECT key, version_no, min(avg_tmpr_c) AS avg_tmpr_c, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY key ORDER BY version_no) AS valid_to, count(*) AS record_cnt
FROM numbered
GROUP BY key, version_no
