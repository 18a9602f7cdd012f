"""Spatial analyses of stations: neighbours, shortage zones and rebalancing transfers."""
