"""Reusable DataFrame operators: merges, ranking, profiling, cleaning, set logic, ML."""
