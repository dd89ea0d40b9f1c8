WITH scanned AS (SELECT *, max(timestamp) OVER (PARTITION BY log_partition ORDER BY log_offset) AS high FROM records)
SELECT log_partition, count(*) AS record_cnt, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - record_cnt AS missing_offsets,
       count(*) FILTER (key IS NULL) AS null_key_cnt, count(*) FILTER (value IS NULL) AS tombstone_cnt,
       count(*) FILTER (age > 1) AS superseded_cnt, count(*) FILTER (timestamp < high) AS out_of_order_cnt
FROM scanned
GROUP BY log_partition
