SELECT DISTINCT msg_offset, is_malformed, $station_fields FROM ($checked_messages)
