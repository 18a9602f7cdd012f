SELECT station_code AS msg_key, $station_fields FROM ($feed_records)
