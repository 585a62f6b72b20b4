SELECT DISTINCT * FROM ${drop_undated_rows}
