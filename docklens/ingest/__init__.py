"""Ingestion of API pages into snapshots: normalise, serialise, validate, enrich and load."""
