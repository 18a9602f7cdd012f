"""Structured Streaming jobs: the publisher, the loader and the live monitors."""
