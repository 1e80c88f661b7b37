"""Domain batch jobs: each module turns raw tables into reports and loads."""
