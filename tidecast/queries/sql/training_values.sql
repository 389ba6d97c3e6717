-- uses: training_table
-- One row per month and column, the label among them.
UNPIVOT (SELECT *, spot_close_change_next AS label FROM training_table)
ON COLUMNS(* EXCLUDE (series_id, trade_date, split_name, label))
INTO NAME feature VALUE value
