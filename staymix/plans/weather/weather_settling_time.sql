WITH verdicts AS (
    SELECT key, day, timestamp, coalesce(avg_tmpr_c > 0, false) AS warm
    FROM records JOIN day_keys USING (key) WHERE timestamp IS NOT NULL
    QUALIFY warm IS DISTINCT FROM lag(warm) OVER (PARTITION BY key ORDER BY age DESC)
),
days AS (
    SELECT day, count(*) > 1 AS flipped, (make_timestamp(epoch_us(max(timestamp)))::DATE - day)::INT AS wait
    FROM verdicts GROUP BY key, day
)
SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS day_cnt, count(*) FILTER (flipped) AS flipped_cnt,
       list_sort(list(wait))[(day_cnt * 50 + 99) // 100] AS p50_days,
       list_sort(list(wait))[(day_cnt * 99 + 99) // 100] AS p99_days, max(wait) AS p100_days
FROM days
GROUP BY month_start
