-- uses: snapshot_flatten
SELECT *, left(file_name, 8) AS file_day, regexp_extract(file_name, '_([0-9]+)\.json$', 1)::BIGINT AS seq
FROM snapshot_flatten
WHERE regexp_full_match(file_name, '(?s)[0-9]{8}_.*_[0-9]{1,18}\.json')
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY file_day DESC, seq DESC, file_name DESC) = 1
