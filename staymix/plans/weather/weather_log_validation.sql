SELECT log_partition, log_offset, key,
       CASE WHEN day_keys.key IS NULL THEN 'bad_key'
            WHEN value IS NULL THEN NULL
            WHEN payload IS NULL THEN 'malformed'
            WHEN NOT coalesce(regexp_full_match((payload -> '$.Id')::VARCHAR, '-?\d+'), false)
                 OR json_type(payload, ['$.wthr_date', '$.year', '$.month', '$.day'])
                    IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'missing_field'
            WHEN key != (payload ->> '$.Id') || '/' || (payload ->> '$.wthr_date') THEN 'key_mismatch'
            WHEN json_type(payload, '$.avg_tmpr_c') != 'NULL'
                 AND NOT coalesce(avg_tmpr_c BETWEEN -90 AND 60, false) THEN 'bad_temperature' END AS fault
FROM records LEFT JOIN day_keys USING (key)
WHERE fault IS NOT NULL
