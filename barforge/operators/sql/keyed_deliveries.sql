-- Each delivery that names a bar, once.
SELECT DISTINCT * FROM ${drop_undated_rows} WHERE symbol IS NOT NULL
