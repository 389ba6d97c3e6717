-- Every distinct file, with its JSON object if it holds one and its timestamp if that is a real time.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS document
    FROM (SELECT DISTINCT * FROM snapshot_files)
), stamped AS (
    SELECT *, document ->> '$.timestamp' AS local_time, try_strptime(local_time, '%Y/%m/%d %H:%M:%S') AS taken
    FROM parsed
)
SELECT * EXCLUDE (taken), IF(strftime(taken, '%Y/%m/%d %H:%M:%S') = local_time, taken::DATE, NULL) AS trade_date
FROM stamped
