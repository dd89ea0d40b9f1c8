"""Weather log maintenance and health checks, and reports on each hotel's daily weather."""
