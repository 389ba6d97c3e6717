-- uses: snapshot_assemble
SELECT
    * EXCLUDE (polled_at),
    row_number() OVER (PARTITION BY series_id, file_day ORDER BY polled_at) + (
        SELECT count(DISTINCT file_name)
        FROM snapshot_files AS listed
        WHERE listed.series_id = polls.series_id AND file_name LIKE polls.file_day || '\_%\_data\_%' ESCAPE '\'
    ) AS seq
FROM (SELECT * FROM snapshot_assemble JOIN local_time_stamp USING (series_id, polled_at, local_time)) AS polls
