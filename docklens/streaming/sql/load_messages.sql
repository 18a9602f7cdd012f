SELECT $snapshot_fields FROM ($loaded_messages)
