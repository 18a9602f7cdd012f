"""Data sources and sinks: warehouse tables, topics, captured tables, databases and temp files."""
