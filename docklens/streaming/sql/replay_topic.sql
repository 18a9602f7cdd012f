WITH checked AS ($checked_messages),
gained AS (
    SELECT count(*) FROM ($loaded_messages)
    ANTI JOIN station_snapshots USING (station_code, collected_at)
)
SELECT pass_no,
       (SELECT count(*) FROM checked WHERE reject_reason IS NULL) AS accepted,
       (SELECT count(reject_reason) FROM checked) AS rejected,
       if(pass_no = 1, (FROM gained), 0) AS appended,
       (SELECT count(*) FROM station_snapshots) + (FROM gained) AS history_rows
FROM (VALUES (1), (2)) AS passes(pass_no)
