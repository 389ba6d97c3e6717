-- uses: training_table
SELECT *
FROM training_table
WHERE split_name = 'train'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY trade_date DESC) <= 6
