"""Jobs that prepare, validate and maintain booking data."""
