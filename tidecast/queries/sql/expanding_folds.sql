-- uses: training_table
WITH numbered AS (
    SELECT
        series_id, trade_date,
        (row_number() OVER (PARTITION BY series_id ORDER BY trade_date))::INTEGER AS row_no,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM training_table
    WHERE split_name = 'train'
)
SELECT series_id, fold, trade_date, row_no, IF(row_no <= n - 4 + fold, 'train', 'validate') AS fold_role
FROM numbered
JOIN (VALUES (0), (1), (2), (3)) AS folds(fold) ON row_no <= n - 3 + fold
WHERE n >= 5
