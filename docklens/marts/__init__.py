"""Data marts built from the history: latest state, statistics, ranking, indicators and checks."""
