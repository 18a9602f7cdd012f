SELECT page_id, (place - 1)::INT AS position, $station_fields FROM ($feed_records)
