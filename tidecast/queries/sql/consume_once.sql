SELECT series_id, file_name, min(run_date) AS run_date
FROM snapshot_files
JOIN (VALUES (DATE '2025-03-04'), (DATE '2025-03-12'), (DATE '2025-03-21')) AS runs(run_date)
    ON landed_at <= timezone('Asia/Taipei', run_date::TIMESTAMP)
    AND split_part(file_name, '_', 1) <= strftime(run_date - 1, '%Y%m%d')
WHERE starts_with(file_name, '2')
GROUP BY ALL
