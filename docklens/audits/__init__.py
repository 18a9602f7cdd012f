"""Data quality audits: feed deliveries, loaded data and consistency checks."""
