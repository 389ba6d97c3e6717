SELECT DISTINCT series_id, file_name, landed_at
FROM snapshot_files
WHERE starts_with(file_name, '2') AND split_part(file_name, '_', 1) <= '20250320'
