SELECT arrival_no, $snapshot_fields
FROM ($counted_readings)
ANTI JOIN station_snapshots USING (station_code, collected_at)
