SELECT $snapshot_fields FROM ($newest_snapshots)
