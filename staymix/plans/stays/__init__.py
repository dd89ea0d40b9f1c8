"""Reports on individual stays, their guests and their weather."""
