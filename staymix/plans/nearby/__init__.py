"""Jobs that share weather data between nearby hotels."""
