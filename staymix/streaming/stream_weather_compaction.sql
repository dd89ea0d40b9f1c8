SELECT key, value, timestamp, log_partition, log_offset FROM newest WHERE key IS NOT NULL AND value IS NOT NULL
