-- uses: training_table
WITH blocks AS (
    SELECT series_id, trade_date, (ntile(5) OVER (PARTITION BY series_id ORDER BY trade_date) - 1)::INTEGER AS fold
    FROM training_table
    WHERE split_name = 'train'
    QUALIFY count(*) OVER (PARTITION BY series_id) >= 5
)
SELECT *, (count(*) OVER (PARTITION BY series_id, fold))::INTEGER AS fold_size FROM blocks
