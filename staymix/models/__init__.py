"""Hotel, stay and weather models. All are fitted with Spark aggregations, and only their parameters are collected."""
