"""Models trained on historical data: forecasts, risks, clusters, faults and unmet demand."""
