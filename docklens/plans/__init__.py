"""End-to-end warehouse jobs: refresh cycle, rebuild, report, export and compaction."""
