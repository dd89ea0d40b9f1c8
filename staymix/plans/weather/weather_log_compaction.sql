SELECT key, value, timestamp FROM newest
