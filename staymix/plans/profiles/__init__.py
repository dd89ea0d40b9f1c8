"""Jobs that build, maintain and compare stay profiles."""
