SELECT * EXCLUDE (value, age) FROM parsed_records
