"""Compact summaries of all bookings: distinct guests, lead times and the busiest days."""
