SELECT key, value, timestamp, log_partition, log_offset FROM records
