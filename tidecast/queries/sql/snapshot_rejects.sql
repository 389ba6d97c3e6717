-- uses: snapshot_documents
SELECT
    series_id, file_name, landed_at,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN local_time IS NULL THEN 'no_timestamp'
        ELSE 'bad_timestamp'
    END AS reason,
    length(payload)::INTEGER AS payload_chars
FROM snapshot_documents
WHERE trade_date IS NULL
